"""Check the physical plans of the main queries for required and forbidden operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from jobsieve.operators.boards import ALL_BOARDS
from jobsieve.operators.extraction import extract_offers
from jobsieve.operators.upsert import compute_posting_changes, summarize_sightings
from jobsieve.plans.ingest import load_offers
from jobsieve.plans.refresh import compute_linked_silver, refresh
from jobsieve.queries import all_queries
from jobsieve.schemas import BOARD_PAGES, OFFERS, POSITIONS
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Store, open_tables, read_tables
from tests.support import (
    day,
    make_df,
    make_timestamp,
    offer,
    posting,
    values,
    write_tables,
)


@pytest.fixture
def steps(capsys, settings):
    """Return a function that lists a DataFrame's physical plan nodes matching a name pattern."""
    settings({"spark.sql.debug.maxToStringFields": "100"})

    def find_plan_nodes(df, pattern):
        df.explain("formatted")
        sections = capsys.readouterr().out.split("\n\n")
        return [
            text for text in sections if re.match(rf"\s*\(\d+\) (?:{pattern})", text)
        ]

    return find_plan_nodes


@pytest.fixture
def large_store(spark, tmp_path, settings):
    """Return a store of synthetic, untagged postings whose IDs alone are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    positions = [posting(n, description=f"text {n}") for n in range(6000)]
    return Store.scratch(spark, write_tables(tmp_path, positions=positions))


def test_extraction_scans_twice_without_python_udfs_or_html_shuffle(
    spark, small_dir, steps
):
    offers_df = extract_offers(*read_tables(spark, small_dir, BOARD_PAGES), ALL_BOARDS)
    scans = steps(offers_df, "Scan parquet")
    assert len(scans) == 2
    assert all("EqualTo(kind," in scan for scan in scans)
    assert not steps(offers_df, r"\w*(Python|Pandas|Arrow)")
    shuffles = steps(offers_df, "Exchange")
    assert shuffles
    assert not any(re.search(r"\bhtml#", shuffle) for shuffle in shuffles)


def test_shortlist_scans_descriptions_once_with_date_filter_pushdown(
    spark, small_dir, steps
):
    gold_df = all_queries()["gold_shortlist"](spark, small_dir)
    (description_scan,) = [
        scan for scan in steps(gold_df, "Scan parquet") if "description:string" in scan
    ]
    assert (
        "date_registered"
        in description_scan.partition("PushedFilters")[2].partition("\n")[0]
    )


def test_descriptions_are_not_broadcast_even_for_small_inputs(spark, small_dir, steps):
    positions_df, offers_df = read_tables(spark, small_dir, POSITIONS, OFFERS)
    changes_df = compute_posting_changes(
        positions_df, materialize(summarize_sightings(offers_df)), highest_id=None
    )
    for df in (changes_df, compute_linked_silver(open_tables(spark, small_dir))):
        broadcasts = steps(df, "BroadcastExchange")
        assert broadcasts and not any(
            "description#" in broadcast for broadcast in broadcasts
        )


def test_silver_is_built_from_updated_bronze_without_shuffling_descriptions(
    spark, large_store, steps
):
    recrawled_offers = [offer(f"u/{n}", make_timestamp(2)) for n in range(3000)]
    load_offers(large_store, make_df(spark, OFFERS, recrawled_offers))
    silver_df = compute_linked_silver(large_store.snapshot())
    assert not any(
        "description#" in exchange for exchange in steps(silver_df, r"\w*Exchange")
    )
    assert values(silver_df, "position_id", "description", "date_registered") == [
        (n, f"text {n}", day(2 if n < 3000 else 1)) for n in range(6000)
    ]


def test_initial_refresh_avoids_description_shuffle_and_bronze_merge_on_read(
    large_store, steps, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    refresh(large_store)
    exchanges = [
        exchange for df in written_dfs for exchange in steps(df, r"\w*Exchange")
    ]
    assert exchanges and not any("description#" in exchange for exchange in exchanges)
    bronze_df = large_store.read(POSITIONS)
    assert not steps(bronze_df, r"\w*Join")
    assert values(bronze_df.where("k_words_desc IS NOT NULL"), "position_id") == list(
        range(6000)
    )


@pytest.mark.parametrize(
    "name",
    [
        "gold_shortlist",
        "adhoc_sql_read",
        "review_queue",
        "filter_rule_impact",
        "hidden_live_reposts",
        "find_duplicate_candidates",
        "constraint_audit",
        "company_scorecard",
        "market_breakdown",
        "cross_board_overlap",
    ],
)
def test_no_cross_join_python_udf_or_forced_broadcast(
    spark, small_dir, many_tasks, steps, name
):
    result_df = all_queries()[name](spark, small_dir)
    assert steps(result_df, "Scan parquet")
    assert not steps(result_df, r"Cartesian|Broadcast|\w*(Python|Pandas|Arrow)")
