"""Market-level reports: size, composition, churn and overlap between boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lag,
    sequence,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
)

from jobsieve.functions.text import name_key, or_blank, null_if_empty
from jobsieve.operators.layers import flag_current
from jobsieve.sources.scratch import materialize

REACH_WINDOW_DAYS = 7
# 2^14 hashes per sketch: exact up to that many values, with a standard error of 0.8% beyond.
_SKETCH_LOG_SIZE = 14


def compute_market_breakdown(silver: DataFrame) -> DataFrame:
    """Cube posting and employer counts by board, seniority and contract type. Null means 'all'."""
    dimensions = ["source_name", "experience", "employment_type"]
    per_employer = (
        flag_current(silver)
        .fillna("", dimensions)
        .groupBy(*dimensions, null_if_empty(name_key("company_name")).alias("employer"))
        .agg(count("*").alias("postings"), count_if("is_current").alias("current"))
    )
    return per_employer.cube(*dimensions).agg(
        F.sum("postings").alias("postings"),
        F.sum("current").alias("current_postings"),
        count_distinct("employer").alias("employers"),
    )


def compute_board_overlap(positions: DataFrame) -> DataFrame:
    """Compute job counts, shared jobs and Jaccard similarity for each pair of boards.

    Jobs are pre-aggregated by the set of boards they appear on, so pairs are generated from those
    few sets rather than from individual postings.
    """
    jobs = positions.select(
        name_key("title").alias("title"),
        name_key("company_name").alias("employer"),
        "source_name",
    )
    board_sets = materialize(
        jobs.where("title <> '' AND employer <> '' AND source_name <> ''")
        .groupBy("title", "employer")
        .agg(sort_array(collect_set("source_name")).alias("boards"))
        .groupBy("boards")
        .count()
    )
    memberships = board_sets.withColumn("board_a", explode("boards"))
    shared_counts = (
        memberships.withColumn("board_b", explode("boards"))
        .groupBy("board_a", "board_b")
        .agg(F.sum("count").alias("shared_jobs"))
    )
    pairs = (
        memberships.groupBy("board_a")
        .agg(F.sum("count").alias("jobs"))
        .agg(collect_list(struct("board_a", "jobs")).alias("boards"))
        .selectExpr("boards", "inline(boards) AS (board_a, jobs_a)")
        .selectExpr("board_a", "jobs_a", "inline(boards) AS (board_b, jobs_b)")
        .where("board_a < board_b")
    )
    pair_counts = pairs.join(shared_counts, ["board_a", "board_b"], "left").fillna(0)
    return pair_counts.withColumn(
        "overlap", expr("shared_jobs / (jobs_a + jobs_b - shared_jobs)")
    )


def compute_daily_churn(offers: DataFrame) -> DataFrame:
    """Count new, continuing, returning and removed postings per board and crawl day.

    Both windows have at most one row per day in each partition, which bounds partition size.
    """
    url_days = offers.where("url <> ''").select(
        or_blank("source_name").alias("source_name"),
        "url",
        to_date("fetched_at").alias("day"),
    )
    prev_seen_day = lag("day").over(
        Window.partitionBy("source_name", "url").orderBy("day")
    )
    daily = (
        url_days.distinct()
        .withColumn("last_shown", prev_seen_day)
        .groupBy("source_name", "day", "last_shown")
        .count()
        .groupBy("source_name", "day")
        .agg(
            expr("sum(count) AS seen"),
            expr("sum(if(last_shown IS NULL, count, 0)) AS first_seen"),
            expr("max(struct(last_shown, count)) AS most_recent"),
        )
    )
    board_window = Window.partitionBy("source_name").orderBy("day")
    continued_expr = "if(most_recent.last_shown = previous.day, most_recent.count, 0)"
    return daily.withColumn(
        "previous", lag(struct("day", "seen")).over(board_window)
    ).selectExpr(
        "source_name",
        "day",
        "seen",
        "first_seen",
        f"{continued_expr} AS continued",
        f"seen - first_seen - {continued_expr} AS returned",
        f"coalesce(previous.seen, 0) - {continued_expr} AS gone",
    )


def estimate_rolling_reach(
    offers: DataFrame, window_days: int = REACH_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct postings and employers per board and crawl day over a trailing window.

    Offers are aggregated in one pass into theta sketches per board and day; only those are merged.
    """
    value_cols = {
        "urls": null_if_empty("url"),
        "employers": null_if_empty(name_key("company_name")),
    }
    sketches, estimates = [], []
    for name, value in value_cols.items():
        sketches.append(theta_sketch_agg(value, _SKETCH_LOG_SIZE).alias(name))
        merged = theta_union_agg(name, _SKETCH_LOG_SIZE)
        estimates.append(theta_sketch_estimate(merged).alias(name))
    board = or_blank("source_name")
    crawl_date = to_date("fetched_at")
    daily = offers.groupBy(board.alias("source_name"), crawl_date.alias("crawled")).agg(
        *sketches
    )
    return (
        daily.withColumn(
            "day", explode(sequence("crawled", date_add("crawled", window_days - 1)))
        )
        .groupBy("source_name", "day")
        .agg(F.max("crawled").alias("last_crawled"), *estimates)
        .where("day = last_crawled")
        .drop("last_crawled")
    )
