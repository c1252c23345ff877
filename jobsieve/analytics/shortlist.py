"""Shortlist reports: stage funnel, hidden reposts, change preview, backfill and review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from jobsieve.functions.text import or_blank
from jobsieve.operators import layers
from jobsieve.operators.dedupe import (
    HAS_JOB_KEY,
    JOB_KEY,
    ORDER_BY_URL,
    group_by_job,
    select_survivors,
)
from jobsieve.operators.rules import FILTER_TARGETS
from jobsieve.operators.skew import lookup_join
from jobsieve.operators.upsert import update_last_seen_dates, summarize_sightings
from jobsieve.operators.validation import filter_valid_offers
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize

QUEUE_LENGTH = 20

# Columns that determine whether a posting is a duplicate or excluded.
_FILTERED_COLUMNS = tuple(FILTER_TARGETS.values())


def compute_funnel(
    positions: DataFrame, translations: DataFrame, filters: DataFrame
) -> DataFrame:
    """Count the postings remaining per board after each stage from bronze to gold."""
    board = or_blank("source_name").alias("source_name")
    bronze_counts = positions.groupBy(board).agg(
        count("*").alias("bronze_rows"), F.max("date_registered").alias("last_seen")
    )
    silver = select_survivors(
        positions, ["source_name", "date_registered", *_FILTERED_COLUMNS]
    )
    daily = materialize(
        layers.apply_filter_rules(silver, translations, filters)
        .groupBy(board, "date_registered", "excluded")
        .count()
    )
    stage_counts = (
        layers.flag_current(daily)
        .groupBy("source_name")
        .agg(
            expr("sum(count) AS silver_rows"),
            expr("sum(count) FILTER (WHERE is_current) AS current_rows"),
            expr("sum(count) FILTER (WHERE is_current AND excluded) AS excluded_rows"),
            expr("sum(count) FILTER (WHERE is_current AND NOT excluded) AS gold_rows"),
        )
    )
    counts = bronze_counts.join(stage_counts, "source_name", "left").fillna(0)
    return counts.select(
        "source_name", "bronze_rows", *stage_counts.columns[1:], "last_seen"
    )


def hidden_live_reposts(positions: DataFrame) -> DataFrame:
    """Return current postings that deduplication drops in favor of a stale duplicate."""
    flagged = layers.flag_current(positions).where(HAS_JOB_KEY)
    stale_survivors = (
        select_survivors(
            flagged, [*JOB_KEY, "position_id", "date_registered", "is_current"]
        )
        .where("copies > 1 AND NOT is_current")
        .selectExpr(*JOB_KEY, "position_id AS kept_id", "date_registered AS kept_date")
    )
    hidden = lookup_join(
        layers.filter_latest_date(positions), stale_survivors, JOB_KEY, "inner"
    )
    return hidden.select("position_id", "url", *JOB_KEY, "kept_id", "kept_date")


def changes(
    positions: DataFrame, offers: DataFrame, translations: DataFrame, filters: DataFrame
) -> DataFrame:
    """Preview what upserting the offers would add to or remove from the shortlist, and why."""
    columns = ["position_id", "url", "date_registered", *_FILTERED_COLUMNS]
    stored = positions.select(*columns)
    incoming = summarize_sightings(filter_valid_offers(offers), _FILTERED_COLUMNS).drop(
        "first_sighting"
    )
    upserted = update_last_seen_dates(stored, incoming).unionByName(
        incoming.join(stored, "url", "left_anti"), allowMissingColumns=True
    )
    before, after = run_concurrently(
        positions.sparkSession,
        lambda: materialize(select_survivors(stored, columns)),
        lambda: materialize(select_survivors(upserted, columns)),
    )
    snapshots = (
        layers.flag_current(before)
        .where("is_current")
        .withColumn("is_after", lit(False))
        .unionByName(layers.flag_current(after).withColumn("is_after", lit(True)))
    )
    diff = (
        layers.apply_filter_rules(snapshots, translations, filters)
        .withColumn("listed", expr("is_current AND NOT excluded"))
        .groupBy("url", *JOB_KEY)
        .agg(
            expr("bool_or(listed AND NOT is_after) AS was_listed"),
            expr("bool_or(listed AND is_after) AS is_listed"),
            expr("bool_or(is_after) AS in_silver"),
            expr("count(position_id) > 0 AS was_stored"),
        )
    )
    return diff.where("was_listed OR is_listed").selectExpr(
        "url",
        *JOB_KEY,
        """CASE
            WHEN was_listed AND is_listed THEN 'kept'
            WHEN is_listed THEN if(was_stored, 'returned', 'new')
            ELSE if(in_silver, 'not_seen', 'displaced') END AS change""",
    )


def backfill_shortlists(
    positions: DataFrame, offers: DataFrame, translations: DataFrame, filters: DataFrame
) -> DataFrame:
    """Backfill daily shortlists from a backlog of offers, as if the pipeline had run each day.

    Instead of rebuilding silver day by day, this computes the period in which each posting wins
    deduplication, so a year of backlog takes the same number of passes as a week.
    """
    valid_offers = filter_valid_offers(offers)
    url_days = valid_offers.select("url", to_date("fetched_at").alias("day")).distinct()
    url_days, winner_periods = run_concurrently(
        positions.sparkSession,
        lambda: materialize(url_days),
        lambda: materialize(
            layers.apply_filter_rules(
                _compute_dedup_winner_periods(positions, valid_offers),
                translations,
                filters,
            )
        ),
    )
    winner_days = winner_periods.join(url_days, "url").unionByName(
        winner_periods.withColumn("day", col("stored_on"))
    )

    last_stored_date = layers.latest_date(positions)
    run_days = url_days.where(
        last_stored_date.isNull() | (col("day") > last_stored_date)
    )
    calendar = (
        winner_days.selectExpr("day", "displaced_on", "false AS is_run")
        .union(run_days.selectExpr("day", "NULL", "true"))
        .groupBy("day")
        .agg(F.max("displaced_on").alias("held_until"), F.max("is_run").alias("is_run"))
    )
    # A run's current date is the latest date of any surviving posting as of that run. The collected
    # array has one entry per calendar day, regardless of the number of postings.
    current_day_expr = (
        "array_max(filter(days, d -> d.day <= run_day AND run_day < d.held_until).day)"
    )
    runs = (
        calendar.agg(collect_list(struct("day", "held_until", "is_run")).alias("days"))
        .selectExpr("days", "explode(filter(days, d -> d.is_run).day) AS run_day")
        .selectExpr("run_day", f"{current_day_expr} AS day")
    )
    candidates = lookup_join(winner_days.where("NOT excluded"), runs, "day", "inner")
    return (
        candidates.where("run_day < displaced_on")
        .select("run_day", "url", *JOB_KEY)
        .distinct()
    )


def review_queue(
    shortlist: DataFrame,
    assessments: DataFrame,
    companies: DataFrame,
    top_k: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the ``top_k`` unscored shortlist postings per board, highest company rating first."""
    unscored = shortlist.join(
        assessments.where("value IS NOT NULL"), "position_id", "left_anti"
    )
    ratings = companies.selectExpr("company_id", "score AS company_score")
    # Each task keeps only its local top-k rows per board before the shuffle.
    rank = row_number().over(
        Window.partitionBy("source_name").orderBy(
            desc_nulls_last("company_score"), *ORDER_BY_URL
        )
    )
    return (
        lookup_join(unscored, ratings, "company_id")
        .withColumn("source_name", or_blank("source_name"))
        .withColumn("place", rank)
        .where(col("place") <= top_k)
        .select("source_name", "place", "position_id", *JOB_KEY, "company_score")
    )


def _compute_dedup_winner_periods(
    positions: DataFrame, valid_offers: DataFrame
) -> DataFrame:
    """Return postings that win deduplication at load time, with ``displaced_on`` as the end date."""
    stored = positions.selectExpr(
        "position_id", "url", "date_registered AS stored_on", *_FILTERED_COLUMNS
    )
    new_postings = (
        summarize_sightings(valid_offers, _FILTERED_COLUMNS)
        .join(positions, "url", "left_anti")
        .selectExpr(
            "url", "date(first_sighting.fetched_at) AS loaded_on", *_FILTERED_COLUMNS
        )
    )
    winner = F.min(struct(*ORDER_BY_URL, "stored_on", *_FILTERED_COLUMNS)).alias("best")
    daily = group_by_job(
        stored.unionByName(new_postings, allowMissingColumns=True), "loaded_on"
    ).agg(winner)
    # One row per job and day remains, so window partition size is bounded by the number of days.
    job_window = Window.partitionBy(*JOB_KEY, "_alone").orderBy("loaded_on")
    return (
        daily.withColumn("smallest_so_far", F.min("best.url").over(job_window))
        .where("best.url = smallest_so_far")
        .select(
            "best.*",
            coalesce(
                lead("loaded_on").over(job_window), expr("DATE '9999-12-31'")
            ).alias("displaced_on"),
        )
    )
