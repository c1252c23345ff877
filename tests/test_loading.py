"""Tests for validation, upserts and the daily run."""

import json
import logging

import pytest

from jobsieve.cli import main
from jobsieve.operators import boards, extraction
from jobsieve.operators.upsert import upsert_positions
from jobsieve.operators.validation import split_invalid
from jobsieve.plans import daily, ingest
from jobsieve.schemas import (
    BOARD_PAGES,
    OFFERS,
    POSITIONS,
    QUARANTINE,
    REFUSED_LINES,
    TABLES,
)
from jobsieve.sources.landing import read_lines, write_lines
from jobsieve.sources.sheets import read_sheet
from jobsieve.sources.store import Store, Transaction, open_tables
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    offer,
    posting,
    values,
    write_tables,
)


def test_validation_counts_code_points_and_reports_all_violations(spark):
    offers = [
        offer("", make_timestamp(1), title="🐕" * 500, description="x" * 100_000),
        offer("long", make_timestamp(1), title="🐕" * 501),
        offer(None, make_timestamp(1), salary=" " * 201, category="x" * 201),
    ]
    valid_df, invalid_df = split_invalid(make_df(spark, OFFERS, offers))
    assert values(valid_df, "url") == [""]
    assert values(invalid_df, "reasons") == [
        "category_too_long,salary_too_long,url_null",
        "title_too_long",
    ]


def test_upsert_keeps_first_content_and_latest_date(spark):
    existing_postings = [
        posting(7, title="old"),
        posting(9, title="kept", date_registered=day(20)),
    ]
    offers = [
        offer("u/7", make_timestamp(3), title="edited"),
        offer("u/9", make_timestamp(3), title="edited"),
        offer("u/new", make_timestamp(5), title="second"),
        offer("u/new", make_timestamp(4), title="first"),
        offer("u/new", make_timestamp(1), title="x" * 501),
    ]
    bronze_df = upsert_positions(
        make_df(spark, POSITIONS, existing_postings), make_df(spark, OFFERS, offers)
    )
    assert values(bronze_df, "position_id", "title", "date_registered") == [
        (7, "old", day(3)),
        (9, "kept", day(20)),
        (10, "first", day(5)),
    ]


def test_run_date_overrides_fetch_date(spark):
    offers_df = make_df(spark, OFFERS, [offer("u", make_timestamp(3))])
    bronze_df = upsert_positions(
        make_df(spark, POSITIONS, []), offers_df, run_date=day(8)
    )
    assert values(bronze_df, "position_id", "date_registered") == [(1, day(8))]


def test_load_offers_is_idempotent_for_bronze_and_quarantine(spark, tmp_path):
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", **make_edge_case_tables(2)),
    )
    offers_df = store.read(OFFERS)
    expected_df = upsert_positions(store.read(POSITIONS), offers_df)
    for _ in range(2):
        ingest.load_offers(store, offers_df.repartition(3))
        assert_same_rows(store.read(POSITIONS), expected_df)
        assert_same_rows(store.read(QUARANTINE), split_invalid(offers_df)[1])


def test_quarantine_is_partitioned_by_board(spark, tmp_path):
    source_names = ["alder", "cedar", None, "../up", "x" * 300]
    offers = [
        offer(None, make_timestamp(n), source_name=name)
        for n, name in enumerate(source_names)
    ]
    store = Store(spark, str(tmp_path))
    ingest.load_offers(store, make_df(spark, OFFERS, offers))
    partition_names = {folder.name for folder in tmp_path.glob("quarantine/*/board=*")}
    assert partition_names == {"board=alder", "board=cedar", "board=unknown"}
    assert set(values(store.read(QUARANTINE), "source_name")) == set(source_names)


def test_board_name_and_base_url_are_configurable(spark, caplog):
    card = "<div class=job_seen_beacon><h2><a href=/1>junior dev</a></h2></div>"
    listing = {"source_name": "oak", "kind": "listing", "fetched_at": make_timestamp(1)}
    pages = [
        listing | {"url": "good", "html": card},
        listing | {"url": "redesigned", "html": "<p>"},
    ]
    with caplog.at_level(logging.WARNING):
        oak_board = boards.ElmBoard("oak", "https://oak.example")
        offers_df = ingest.extract_offers_with_warnings(
            make_df(spark, BOARD_PAGES, pages), [oak_board]
        )
    assert values(offers_df, "source_name", "url", "experience") == [
        ("oak", "https://oak.example/1", "junior")
    ]
    assert "redesigned" in caplog.text


def test_multi_board_extraction_matches_union_of_per_board_results(spark):
    pages_df = make_df(spark, BOARD_PAGES, make_edge_case_tables(3)["board_pages"])
    per_board_dfs = [
        extraction.extract_offers(pages_df, [board]) for board in boards.ALL_BOARDS
    ]
    combined_df = extraction.extract_offers(pages_df, boards.ALL_BOARDS)
    assert_same_rows(combined_df, extraction.union_sources(*per_board_dfs))


def test_pages_round_trip_through_landing_directory(spark, tmp_path):
    texts = [None, "", 'a\r\n"b"\\ \u2028 \x00 🐕']
    fetched_at = make_timestamp(1).replace(microsecond=123456)
    page_metadata = {
        "url": "u",
        "source_name": "elm",
        "kind": "detail",
        "fetched_at": fetched_at,
    }
    pages_df = make_df(
        spark, BOARD_PAGES, [page_metadata | {"html": text} for text in texts]
    )
    write_lines(pages_df, str(tmp_path))
    assert_same_rows(
        read_lines(spark, str(tmp_path), BOARD_PAGES).select("record.*"), pages_df
    )


def test_loading_selected_boards_skips_corrupt_lines_and_records_them_once(
    spark, tmp_path
):
    # A synthetic page record and deliberately corrupted copies of it.
    card = "<div class=job_seen_beacon><h2><a href=/1>Dev</a></h2></div>"
    fields = {"url": "l", "source_name": "elm", "kind": "listing", "html": card}
    valid_line = json.dumps(fields | {"fetched_at": "2024-07-01T10:00:00"})
    malformed_lines = [
        valid_line[:40],
        f"[{valid_line}]",
        valid_line + valid_line,
        f'{valid_line},"more":1',
        "",
        "null",
    ]
    bad_field_lines = [json.dumps(fields), json.dumps(fields | {"fetched_at": "soon"})]
    (tmp_path / "lines.json").write_text(
        "\n".join([*malformed_lines, valid_line, *bad_field_lines])
    )
    cli_args = ["--store", f"{tmp_path}/store", "--from", f"{tmp_path}/lines.json"]
    for _ in range(2):
        assert (
            main(["load-pages", *cli_args, "--board", "elm=https://jobs.example"]) == 0
        )
    tables = open_tables(spark, f"{tmp_path}/store")
    assert values(tables.read(POSITIONS), "url") == ["https://jobs.example/1"]
    assert values(tables.read(REFUSED_LINES), "outcome", "line") == sorted(
        [("malformed", line) for line in malformed_lines]
        + [("bad_field", line) for line in bad_field_lines]
    )


def test_dump_import_is_atomic_across_files_and_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    # A synthetic PostgreSQL dump.
    copy_header = 'COPY public.param_translate (pvalue, "id_", pkey) FROM stdin;'
    lines = [
        "-- notes",
        "COPY public.other (note) FROM stdin;",
        copy_header,
        "\\.",
        "",
        copy_header,
    ]
    lines += [
        "\\N\t0\t",
        "\\\\N\\\\\\n\\t\t1\t\\\\.",
        *(f"v\t{n}\tk" for n in range(2, 200)),
        "\\.",
    ]
    (tmp_path / "dump").mkdir()
    store = Store(spark, str(tmp_path / "store"))
    (tmp_path / "dump" / "a").write_text("\n".join(lines[:100]))
    with pytest.raises(ValueError, match="ends within"):
        ingest.import_dump(store, str(tmp_path / "dump"))
    assert store.newest_version() == 0

    (tmp_path / "dump" / "b").write_text("\n".join(lines[100:] + ["x\t999\tx"]))
    ingest.import_dump(store, str(tmp_path / "dump"))
    assert values(store.read(TABLES["translation_rules"]), "id_", "pkey", "pvalue") == [
        (0, "", None),
        (1, "\\.", "\\N\\\n\t"),
        *((rule_id, "k", "v") for rule_id in range(2, 200)),
    ]


def test_daily_run_resumed_at_each_stage_matches_uninterrupted_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    baseline_sheet_path = daily.daily_run(
        spark, sample_dir, str(tmp_path / "unbroken"), day(21)
    )
    assert baseline_sheet_path.endswith("/data24_07_21")

    original_commit = Transaction.commit
    output_dir = str(tmp_path / "stopped")
    for max_commits in range(3):
        remaining_commits = iter(range(max_commits))

        def commit_or_interrupt(transaction, remaining_commits=remaining_commits):
            if next(remaining_commits, None) is None:
                raise KeyboardInterrupt
            original_commit(transaction)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Transaction, "commit", commit_or_interrupt)
            daily.daily_run(spark, sample_dir, output_dir, day(21))

    resumed_sheet_path = daily.daily_run(spark, sample_dir, output_dir, day(21))
    assert_same_rows(
        read_sheet(spark, resumed_sheet_path), read_sheet(spark, baseline_sheet_path)
    )
    stores = open_tables(spark, output_dir), open_tables(
        spark, str(tmp_path / "unbroken")
    )
    for table in (POSITIONS, QUARANTINE):
        assert_same_rows(*(store.read(table) for store in stores))
