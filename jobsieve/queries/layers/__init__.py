"""Queries that run the layer refresh or its individual steps, and inspect duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from jobsieve.operators import companies, dedupe, layers
from jobsieve.plans import catalog, ingest, refresh
from jobsieve.schemas import (
    COMPANIES,
    EXCLUDED,
    FILTER_RULES,
    OFFERS,
    POSITIONS,
    SILVER,
    TRANSLATION_RULES,
)
from jobsieve.sources.store import Snapshot, Store, open_tables, read_tables

log = logging.getLogger(__name__)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the layers and return the published silver table with each posting's outcome."""
    store = Store.scratch(spark, data_dir)
    refresh.try_refresh(store)
    snapshot = store.snapshot()
    return layers.with_outcome(snapshot.read(SILVER), snapshot.read(EXCLUDED))


def refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before and after loading offers; return each run's commit status and row counts."""
    store = Store.scratch(spark, data_dir)
    first_run = _count_layer_rows(1, refresh.try_refresh(store), store.snapshot())
    ingest.load_offers(store, store.read(OFFERS))
    return first_run.union(
        _count_layer_rows(2, refresh.try_refresh(store), store.snapshot())
    )


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag untagged bronze postings and return every posting's tags with a ``newly_tagged`` flag."""
    store = Store.scratch(spark, data_dir)
    tag_flags = store.read(POSITIONS).selectExpr(
        "position_id", "k_words_desc IS NULL AS newly_tagged"
    )
    with store.transaction() as transaction:
        refresh.tag_untagged_postings(transaction)
    return (
        store.read(POSITIONS)
        .select("position_id", "k_words_desc")
        .join(tag_flags, "position_id")
    )


def retag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stale bronze tags using the current rules and return the changes."""
    return refresh.retag_postings(Store.scratch(spark, data_dir))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver with deduplicated, trimmed and translated bronze rows and return it."""
    store = Store.scratch(spark, data_dir)
    with store.transaction() as transaction:
        transaction.replace(SILVER, _build_silver(transaction))
    return store.read(SILVER)


def link_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with company IDs and return the links, or no rows if a name is ambiguous."""
    store = Store.scratch(spark, data_dir)
    try:
        with store.transaction() as transaction:
            transaction.replace(SILVER, refresh.compute_linked_silver(transaction))
    except companies.AmbiguousCompanyError as exc:
        log.error("Nothing is linked: %s", exc)
    # Silver does not record which IDs were matched by name, so repeat the lookup.
    silver = store.read(SILVER).select("position_id", "company_name", "company_id")
    return companies.link_companies(silver, store.read(COMPANIES))


def excluded_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the excluded table with the IDs of current postings that match a filter rule."""
    store = Store.scratch(spark, data_dir)
    with store.transaction() as transaction:
        filter_rules = transaction.read(FILTER_RULES)
        transaction.replace(
            EXCLUDED, layers.find_excluded_ids(_build_silver(transaction), filter_rules)
        )
    return store.read(EXCLUDED)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate bronze postings and the posting that deduplication retains."""
    return dedupe.find_duplicate_groups(*read_tables(spark, data_dir, POSITIONS))


def dedupe_keep_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, keeping the most recently seen posting in each group."""
    output_columns = ["position_id", "url", "title", "company_name", "date_registered"]
    deduped = dedupe.select_survivors(
        *read_tables(spark, data_dir, POSITIONS), output_columns, dedupe.ORDER_BY_NEWEST
    )
    return deduped.selectExpr(*output_columns, "copies - 1 AS dropped")


def find_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of postings in the scratch table that deduplication would remove."""
    catalog.register_duplicate_finder(open_tables(spark, data_dir))
    return spark.sql("SELECT pos_id FROM find_duplicate_candidates()")


def _build_silver(snapshot: Snapshot) -> DataFrame:
    return layers.build_silver(
        snapshot.read(POSITIONS), snapshot.read(TRANSLATION_RULES)
    )


def _count_layer_rows(run_no: int, committed: bool, snapshot: Snapshot) -> DataFrame:
    silver = snapshot.read(SILVER)
    tables_by_metric = {
        "silver_rows": silver,
        "excluded_rows": snapshot.read(EXCLUDED),
        "gold_rows": refresh.read_published_gold(snapshot),
    }
    bronze_counts = snapshot.read(POSITIONS).selectExpr(
        "count(*) AS bronze_rows", "count_if(k_words_desc IS NULL) AS untagged_rows"
    )
    return bronze_counts.select(
        lit(run_no).alias("run_no"),
        lit(committed).alias("committed"),
        "*",
        *(
            df.agg(count("*")).scalar().alias(metric)
            for metric, df in tables_by_metric.items()
        ),
        layers.latest_date(silver).alias("silver_date"),
    )
