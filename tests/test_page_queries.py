"""Test the captured-page queries against a pure Python reference implementation."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from jobsieve.analytics.pay import extract_salary_ranges
from jobsieve.operators.boards import ALDER, CEDAR
from jobsieve.operators.extraction import extract_offers
from jobsieve.queries import statement
from jobsieve.queries.pages import contract_salaries
from jobsieve.schemas import BOARD_PAGES, POSITIONS
from jobsieve.sources.store import read_tables
from tests import plain_pages as plain
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    parametrize_queries,
    read_rows,
    run_in_duckdb,
    values,
    write_tables,
)


@pytest.fixture
def pages(data_dir):
    return read_rows(data_dir, BOARD_PAGES)


@pytest.fixture
def loaded_bronze(data_dir, pages, tmp_path):
    """Build the expected bronze rows: extract active boards' offers in Python, upsert in SQL."""
    offers = plain.offers(pages, ["alder", "cedar", "dogwood"])
    tables_dir = write_tables(
        tmp_path / "loaded", positions=read_rows(data_dir, POSITIONS), offers=offers
    )
    return run_in_duckdb(tables_dir, statement("offers_upsert"))[1]


def pick(row, *columns):
    return {column: row[column] for column in columns}


@parametrize_queries(*(f"extract_{board}_offers" for board in plain.BOARDS))
def test_extracts_offers_for_each_board(result, pages, name):
    assert_same_rows(result.rows, plain.offers(pages, [name.split("_")[1]]))


@parametrize_queries("listing_cards")
def test_listing_cards(result, pages):
    columns = ("source_name", "listing_url", "fetched_at", "card_pos", "url")
    expected = [pick(offer, *columns) for offer in plain.offers(pages)]
    assert_same_rows(result.rows, expected)


@parametrize_queries("missing_detail_pages")
def test_missing_detail_pages(result, pages):
    offers = plain.offers(pages)
    attempted_urls = [page["url"] for page in plain.captures(pages, "detail")]
    expected = []
    for url in {offer["url"] for offer in offers} - {
        None,
        *plain.get_latest_detail_pages(pages),
    }:
        fetch_times = [offer["fetched_at"] for offer in offers if offer["url"] == url]
        expected.append(
            {
                "url": url,
                "cards": len(fetch_times),
                "failed_fetches": attempted_urls.count(url),
            }
            | {"first_listed_at": min(fetch_times), "last_listed_at": max(fetch_times)}
        )
    assert_same_rows(result.rows, expected)


@parametrize_queries("empty_listing_alerts")
def test_empty_listing_alerts(result, pages):
    listings = plain.captures(pages, "listing", plain.BOARDS)
    non_empty = [
        page for page in listings if plain.cards(page["source_name"], page["html"])
    ]
    expected = []
    for page in listings:
        if page not in non_empty:
            fetch_times = [
                p["fetched_at"]
                for p in non_empty
                if p["source_name"] == page["source_name"]
            ]
            expected.append(
                pick(page, "source_name", "fetched_at")
                | {"listing_url": page["url"]}
                | {"reason": "no_html" if page["html"] is None else "no_cards"}
                | {
                    "last_good_at": max(
                        (t for t in fetch_times if t < page["fetched_at"]), default=None
                    )
                }
            )
    assert_same_rows(result.rows, expected)


@parametrize_queries("embedded_json_status")
def test_embedded_json_status(result, pages):
    expected = []
    detail_pages = plain.captures(pages, "detail", ["alder", "cedar", "dogwood"])
    for page in detail_pages + plain.captures(pages, "listing", ["dogwood"]):
        is_cedar = page["source_name"] == "cedar"
        script_id = "serverApp-state" if is_cedar else "__NEXT_DATA__"
        expected.append(
            pick(page, "url", "fetched_at", "source_name", "kind")
            | {"status": plain.parse_script_json(page["html"], "id", script_id)[0]}
            | {
                "payload_key": (
                    plain.extract_cedar_offer(page["html"])[0] if is_cedar else None
                )
            }
        )
    assert_same_rows(result.rows, expected)


@parametrize_queries("contract_salaries")
def test_contract_salaries(result, pages):
    expected = []
    for page in plain.get_latest_detail_pages(pages).values():
        contracts = []
        if page["source_name"] == "alder":
            document = plain.parse_script_json(page["html"])[1]
            types = (
                plain.get_json_path(document, "props.pageProps.offer.employmentTypes")
                or []
            )
            contracts = [
                (terms["type"], terms["fromPln"], terms["toPln"]) for terms in types
            ]
        if page["source_name"] == "cedar":
            offer = plain.extract_cedar_offer(page["html"])[1]
            for contract_type, terms in (
                plain.get_json_path(offer, "essentials.originalSalary.types") or {}
            ).items():
                contracts.append(
                    (
                        contract_type,
                        plain.get_json_path(terms, "range.0"),
                        plain.get_json_path(terms, "range.1"),
                    )
                )
        for contract_pos, (contract_type, low, high) in enumerate(contracts):
            expected.append(
                pick(page, "url", "source_name")
                | {"contract_pos": contract_pos, "contract_type": contract_type}
                | {"pay_from": low and float(low), "pay_to": high and float(high)}
            )
    assert_same_rows(result.rows, expected)


def test_parsed_salary_ranges_match_contract_salaries(spark, sample_dir):
    offers_df = extract_offers(
        *read_tables(spark, sample_dir, BOARD_PAGES), [ALDER, CEDAR]
    )
    salaries_df = offers_df.selectExpr("url AS position_id", "salary").distinct()
    ranges_df = extract_salary_ranges(salaries_df)
    is_unambiguous = ~col("url").isin(
        values(ranges_df.where("ambiguous"), "position_id")
    )
    parsed_df = ranges_df.withColumnRenamed("position_id", "url").where(is_unambiguous)
    contracts_df = contract_salaries(spark, sample_dir).join(
        offers_df, "url", "left_semi"
    )
    expected_df = contracts_df.dropna("all", subset=["pay_from", "pay_to"]).where(
        is_unambiguous
    )
    pay_columns = ("pay_from", "pay_to")
    assert values(parsed_df, "url", "range_pos", *pay_columns) == values(
        expected_df, "url", "contract_pos", *pay_columns
    )
    assert not parsed_df.isEmpty()


@parametrize_queries("stream_card_details")
def test_streamed_detail_fetch_times(result, pages):
    detail_pages = [
        page for page in plain.captures(pages, "detail") if page["html"] is not None
    ]
    expected = []
    for card in plain.offers(pages):
        if card["url"] is not None:
            fetch_times = [
                page["fetched_at"]
                for page in detail_pages
                if page["url"] == card["url"]
            ]
            times_in_window = [
                t
                for t in fetch_times
                if timedelta(0) <= t - card["fetched_at"] <= timedelta(hours=1)
            ]
            card_fields = pick(card, "listing_url", "fetched_at", "card_pos", "url")
            expected.append(
                card_fields | {"detail_fetched_at": min(times_in_window, default=None)}
            )
    assert_same_rows(result.rows, expected)


@parametrize_queries("board_ingest")
def test_board_ingest(result, loaded_bronze):
    assert_same_rows(result.rows, loaded_bronze)


@parametrize_queries("ingest_chosen_boards")
def test_ingests_selected_boards_with_configured_base_urls(
    result, data_dir, pages, tmp_path
):
    # No detail pages were captured under birch's overridden base URL.
    birch_offers = plain.offers(
        [page for page in pages if page["kind"] == "listing"], ["birch"]
    )
    for offer in birch_offers:
        offer["url"] = offer["url"] and offer["url"].replace(
            "//birch", "//jobs.birch", 1
        )
    offers = birch_offers + plain.offers(pages, ["cedar", "dogwood", "elm"])
    tables_dir = write_tables(
        tmp_path, positions=read_rows(data_dir, POSITIONS), offers=offers
    )
    assert_same_rows(
        result.rows, run_in_duckdb(tables_dir, statement("offers_upsert"))[1]
    )


@parametrize_queries("daily_run_twice")
def test_consecutive_daily_runs_preserve_ids_tags_and_scores(
    result, data_dir, pages, tmp_path
):
    tables = {table.name: read_rows(data_dir, table) for table in INPUT_TABLES}
    last_day = max((page["fetched_at"].date() for page in pages), default=None)

    def run_reference_sql(name):
        return run_in_duckdb(write_tables(tmp_path, **tables), statement(name))[1]

    expected = []
    for run_no in (1, 2):
        batch = [
            page
            for page in pages
            if (page["fetched_at"].date() == last_day) == (run_no == 2)
        ]
        tables["offers"] = plain.offers(batch, ["alder", "cedar", "dogwood"])
        tables["positions"] = run_reference_sql("offers_upsert")
        tags = {
            row["position_id"]: row["k_words_desc"]
            for row in run_reference_sql("tag_keywords")
        }
        scores = {row["position_id"]: row["value"] for row in tables["assessments"]}
        exported_ids = {
            row["position_id"] for row in run_reference_sql("review_export")
        }
        for row in tables["positions"]:
            position_id = row["position_id"]
            expected.append(
                pick(row, "url", "position_id", "title", "date_registered")
                | {"run_no": run_no, "k_words_desc": tags[position_id]}
                | {
                    "value": scores.get(position_id),
                    "on_sheet": position_id in exported_ids,
                }
            )
        tables["assessments"] = run_reference_sql("review_import")
    assert_same_rows(result.rows, expected)


@parametrize_queries("stream_board_ingest")
def test_streaming_ingest_matches_batch_load(result, data_dir, loaded_bronze):
    max_id = max(
        (row["position_id"] for row in read_rows(data_dir, POSITIONS)), default=0
    )

    def mask_new_ids(rows):
        return [
            row | {"position_id": min(row["position_id"], max_id + 1)} for row in rows
        ]

    streamed_rows = [row.asDict() for row in result.rows]
    assert len({row["position_id"] for row in streamed_rows}) == len(streamed_rows)
    assert_same_rows(mask_new_ids(streamed_rows), mask_new_ids(loaded_bronze))


@parametrize_queries("daily_run")
def test_daily_run_exports_shortlist_from_ingested_pages(
    result, data_dir, loaded_bronze, tmp_path
):
    tables = {table.name: read_rows(data_dir, table) for table in INPUT_TABLES}
    tables_dir = write_tables(
        tmp_path / "refreshed", **tables | {"positions": loaded_bronze}
    )
    _, expected = run_in_duckdb(tables_dir, statement("review_export"))
    assert_same_rows(result.rows, expected)
