"""Register tables and views for ad-hoc SQL."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import applications, layers
from jobsieve.operators.companies import AmbiguousCompanyError
from jobsieve.operators.dedupe import find_duplicates
from jobsieve.plans.refresh import read_published_gold
from jobsieve.schemas import (
    APPLICATIONS,
    CANDIDATES,
    COMPANIES,
    EXCLUDED,
    FILTER_RULES,
    POSITIONS,
    SILVER,
    TABLES,
    TRANSLATION_RULES,
)
from jobsieve.sources.store import Snapshot

log = logging.getLogger(__name__)


def register_all(snapshot: Snapshot) -> None:
    """Register a snapshot's tables, the three views and the duplicate finder in its session."""
    for table in TABLES.values():
        if snapshot.holds(table):
            snapshot.read(table).createOrReplaceTempView(table.name)
    register_shortlist(snapshot)
    register_applications(snapshot)
    if snapshot.holds(CANDIDATES):
        register_duplicate_finder(snapshot)


def run_sql(
    spark: SparkSession, statement: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Run SQL against the registered views. ``columns``, if given, rename the result by position."""
    result_df = spark.sql(statement)
    return result_df.toDF(*columns) if columns else result_df


def get_current_layers(snapshot: Snapshot) -> layers.Layers:
    """Return the published layers, or compute them if no refresh has run yet."""
    if not snapshot.holds(SILVER):
        input_tables = (POSITIONS, TRANSLATION_RULES, COMPANIES, FILTER_RULES)
        try:
            return layers.build_layers(*map(snapshot.read, input_tables))
        except AmbiguousCompanyError as exc:
            log.error("There is no shortlist: %s", exc)
    stored_layers = map(snapshot.read, (POSITIONS, SILVER, EXCLUDED))
    return layers.Layers(*stored_layers, read_published_gold(snapshot))


def register_shortlist(snapshot: Snapshot) -> None:
    """Register ``silver``, ``excluded`` and the derived ``gold_shortlist`` as temp views."""
    _, silver_df, excluded_df, gold_df = get_current_layers(snapshot)
    silver_df.createOrReplaceTempView(SILVER.name)
    excluded_df.createOrReplaceTempView(EXCLUDED.name)
    gold_df.createOrReplaceTempView("gold_shortlist")


def register_applications(snapshot: Snapshot) -> None:
    """Register the ``application_history`` and ``active_applications`` temp views."""
    tables = snapshot.read(APPLICATIONS), snapshot.read(POSITIONS)
    applications.application_history(*tables).createOrReplaceTempView(
        "application_history"
    )
    applications.active_applications(*tables).createOrReplaceTempView(
        "active_applications"
    )


def register_duplicate_finder(snapshot: Snapshot) -> None:
    """Register the ``find_duplicate_candidates()`` table-valued function."""
    duplicates_df = find_duplicates(snapshot.read(CANDIDATES), snapshot.read(POSITIONS))
    duplicates_df.createOrReplaceTempView("duplicate_candidates")
    snapshot.spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION find_duplicate_candidates()
        RETURNS TABLE (pos_id BIGINT) RETURN SELECT pos_id FROM duplicate_candidates"""
    )
