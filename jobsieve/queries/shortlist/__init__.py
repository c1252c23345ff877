"""Queries on the shortlist and its filter and translation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.analytics import rule_upkeep, search, shortlist
from jobsieve.operators.layers import build_silver
from jobsieve.plans import catalog
from jobsieve.schemas import (
    ASSESSMENTS,
    COMPANIES,
    DAILY_SHORTLISTS,
    FILTER_RULES,
    OFFERS,
    POSITIONS,
    TRANSLATION_RULES,
)
from jobsieve.sources.store import Store, open_tables, read_tables

_RULE_TABLES = (TRANSLATION_RULES, FILTER_RULES)

EMPLOYER_ACTIVITY_SQL = """
    SELECT listed.company_name, listed.n, coalesce(history.n, 0), coalesce(active.n, 0)
    FROM (SELECT company_name, count(*) AS n FROM gold_shortlist GROUP BY 1) listed
    LEFT JOIN (SELECT company_name, count(*) AS n FROM application_history GROUP BY 1) history
        ON history.company_name = listed.company_name
    LEFT JOIN (SELECT company_name, count(*) AS n FROM active_applications GROUP BY 1) active
        ON active.company_name = trim(listed.company_name)
    WHERE listed.company_name IS NOT NULL
"""

DEFAULT_SEARCHES = ("Python SQL Spark", "Azure Data Factory", "inżynier danych")


def gold_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current postings shortlisted for review."""
    catalog.register_shortlist(open_tables(spark, data_dir))
    return spark.table("gold_shortlist")


def adhoc_sql_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shortlisted employer's postings and applications using the registered SQL views."""
    catalog.register_all(open_tables(spark, data_dir))
    output_columns = ["employer", "shortlisted", "history_rows", "open_rows"]
    return catalog.run_sql(spark, EMPLOYER_ACTIVITY_SQL, output_columns)


def search_postings(
    spark: SparkSession, data_dir: str, search_queries: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Return the 100 most relevant current postings for each free-text search query."""
    return search.search_postings(
        *read_tables(spark, data_dir, POSITIONS), search_queries
    )


def shortlist_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings remaining at each stage from bronze to gold, per board."""
    return shortlist.compute_funnel(
        *read_tables(spark, data_dir, POSITIONS, *_RULE_TABLES)
    )


def hidden_live_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current postings that are missing from the shortlist because of a stale duplicate."""
    return shortlist.hidden_live_reposts(*read_tables(spark, data_dir, POSITIONS))


def shortlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist additions and removals caused by loading the offers, with reasons."""
    return shortlist.changes(
        *read_tables(spark, data_dir, POSITIONS, OFFERS, *_RULE_TABLES)
    )


def shortlist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the shortlists for missed days, one partition per day, and return them all."""
    store = Store.scratch(spark, data_dir)
    with store.transaction() as transaction:
        daily_shortlists = shortlist.backfill_shortlists(
            *map(transaction.read, (POSITIONS, OFFERS, *_RULE_TABLES))
        )
        transaction.replace(DAILY_SHORTLISTS, daily_shortlists, day=col("run_day"))
    return store.read(DAILY_SHORTLISTS)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unscored shortlist postings per board, ranked by employer rating."""
    snapshot = open_tables(spark, data_dir)
    gold = catalog.get_current_layers(snapshot).gold
    return shortlist.review_queue(
        gold, snapshot.read(ASSESSMENTS), snapshot.read(COMPANIES)
    )


def filter_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each filter rule excludes, to find unused, redundant and overly broad rules."""
    positions, translation_rules, filter_rules = read_tables(
        spark, data_dir, POSITIONS, *_RULE_TABLES
    )
    return rule_upkeep.filter_rule_impact(
        build_silver(positions, translation_rules), filter_rules
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the translation rules map each raw attribute value."""
    tables = read_tables(spark, data_dir, POSITIONS, TRANSLATION_RULES)
    return rule_upkeep.compute_translation_coverage(*tables)


def suggest_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skills in scored postings, flagging low-scoring ones as exclusion rule candidates."""
    tables = read_tables(spark, data_dir, POSITIONS, ASSESSMENTS, FILTER_RULES)
    return rule_upkeep.suggest_filter_rules(*tables)
