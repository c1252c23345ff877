"""Deduplicate postings by exact match on title and company name.

Postings with a null title or company name are never treated as duplicates. Groups are aggregated
over a few narrow columns, so large duplicate groups are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, min_by, struct

from jobsieve.operators.skew import lookup_join

JOB_KEY = ("title", "company_name")
HAS_JOB_KEY = "title IS NOT NULL AND company_name IS NOT NULL"

# SQL sort expressions for choosing the survivor: the row that sorts first is kept.
ORDER_BY_URL = ("url", "position_id")
ORDER_BY_NEWEST = (
    "date_registered IS NULL",
    "-unix_date(date_registered)",
    *ORDER_BY_URL,
)


def group_by_job(postings: DataFrame, *extra_columns: str) -> GroupedData:
    """Group by job key and ``extra_columns``. A posting with a null key gets its own group."""
    fallback_key = expr(f"if({HAS_JOB_KEY}, NULL, struct(position_id, url))").alias(
        "_alone"
    )
    return postings.groupBy(*JOB_KEY, fallback_key, *extra_columns)


def select_survivors(
    postings: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ORDER_BY_URL
) -> DataFrame:
    """Return ``columns`` of each job's surviving posting, with the group size as ``copies``."""
    survivor = min_by(struct(*columns), expr(f"struct({', '.join(order_by)})"))
    groups = group_by_job(postings).agg(
        survivor.alias("kept"), count("*").alias("copies")
    )
    return groups.select("kept.*", "copies")


def deduplicate_postings(
    postings: DataFrame, order_by: Sequence[str] = ORDER_BY_URL
) -> DataFrame:
    """Return one posting per job, with all of its columns.

    Survivors are selected on narrow columns and semi-joined back by id. This lets a downstream
    filter, such as one on the current date, be pushed down to the scan of the wide rows.
    """
    survivors = select_survivors(postings, ["position_id"], order_by)
    return postings.join(survivors, "position_id", "left_semi").select(
        *postings.columns
    )


def find_duplicate_groups(postings: DataFrame) -> DataFrame:
    """Summarize each job that has multiple postings, including the survivor's id and URL."""
    per_board = (
        postings.where(HAS_JOB_KEY)
        .groupBy("company_name", "title", "source_name")
        .agg(
            count("*").alias("postings"),
            F.min(struct(*ORDER_BY_URL)).alias("kept"),
            F.max("date_registered").alias("last_seen"),
        )
    )
    groups = per_board.groupBy("company_name", "title").agg(
        F.sum("postings").alias("postings"),
        count("source_name").alias("boards"),
        F.min("kept")["position_id"].alias("kept_id"),
        F.min("kept")["url"].alias("kept_url"),
        F.max("last_seen").alias("last_seen"),
    )
    return groups.where("postings > 1")


def duplicate_candidates(candidates: DataFrame, positions: DataFrame) -> DataFrame:
    """Return candidates whose concatenated company and title match a job duplicated in bronze."""
    join_key = concat("company_name", "title").alias("_spelled")
    duplicate_keys = (
        positions.where(HAS_JOB_KEY)
        .groupBy(*JOB_KEY)
        .count()
        .where("count > 1")
        .select(join_key)
    )
    keyed_candidates = candidates.where(HAS_JOB_KEY).select("*", join_key)
    return lookup_join(keyed_candidates, duplicate_keys, "_spelled", "left_semi").drop(
        "_spelled"
    )


def find_duplicates(candidates: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``pos_id`` of each duplicate candidate whose URL is not the minimum for its job.

    Null URLs sort last. Rows tied for the minimum URL all survive and are not returned.
    """
    duplicates = duplicate_candidates(
        candidates.select("position_id", "url", *JOB_KEY), positions
    )
    min_urls = duplicates.groupBy(*JOB_KEY).agg(F.min("url").alias("smallest"))
    joined = lookup_join(duplicates, min_urls, JOB_KEY, "inner")
    return joined.where("url IS DISTINCT FROM smallest").selectExpr(
        "position_id AS pos_id"
    )
