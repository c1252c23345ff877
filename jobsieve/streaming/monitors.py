"""Running aggregates over a stream of offers.

Late-arriving offers are never dropped, so state is kept in partitioned tables rather than in
Spark's state store. Each micro-batch reads only the partitions that it affects and writes only the
rows that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.text import or_blank
from jobsieve.operators.skew import rows_for
from jobsieve.operators.validation import is_invalid
from jobsieve.schemas import BOARD_HEALTH, HEALTH_FACTS, SIGHTING_DAYS
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Snapshot, Store, Transaction
from jobsieve.streaming import runner

EXPIRY_INTERVAL = "INTERVAL 72 HOURS"
_LATEST_SIGHTING_KEY = "latest_sighting"


def watch_board_health(
    store: Store, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain total, invalid and blank offer counts per board and hour in ``board_health``."""
    return runner.start(store, "health", offers, merge_health, every)


def track_sightings(
    store: Store, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the first, last and next sighting times per URL and day in ``sighting_days``.

    A gap within a day is too short to be an expiration, so ``find_expirations`` needs nothing more.
    """
    return runner.start(store, "sightings", offers, merge_sightings, every)


def find_expirations(snapshot: Snapshot) -> DataFrame:
    """Return sightings followed by a gap of over three days, and when each posting reappeared.

    Gaps are measured in event time: the current time is the latest sighting of any posting. A
    late-arriving sighting that fills a gap removes the corresponding expiration.
    """
    gap_end = coalesce(
        "back_at", lit(snapshot.notes.get(_LATEST_SIGHTING_KEY)).cast("timestamp_ntz")
    )
    gaps_df = snapshot.read(SIGHTING_DAYS).where(
        gap_end > expr(f"last_at + {EXPIRY_INTERVAL}")
    )
    return gaps_df.selectExpr("url", "last_at AS last_seen_at", "back_at")


def merge_health(transaction: Transaction, offers: DataFrame) -> None:
    """Deduplicate a batch's facts against earlier batches and add the new ones to the totals.

    Each offer yields two facts: one for the sighting, and one for its URL appearing in that hour.
    """
    hour_expr = (
        "timestampadd(HOUR, hour(fetched_at), CAST(date(fetched_at) AS timestamp_ntz))"
    )
    is_blank_expr = "coalesce(title, '') = '' OR coalesce(company_name, '') = ''"
    facts_df = offers.withColumn("invalid", is_invalid()).select(
        or_blank("source_name").alias("source_name"),
        expr(f"{hour_expr} AS hour_start"),
        expr(
            f"""stack(2,
                true, concat_ws('|', fetched_at, card_pos, listing_url), invalid, {is_blank_expr},
                false, url, false, false) AS (is_sighting, subject, is_invalid, is_blank)"""
        ),
    )
    dedupe_keys = [*BOARD_HEALTH.key, "is_sighting", "subject"]
    existing_facts_df = transaction.read(HEALTH_FACTS, near=facts_df)
    new_facts_df = (
        facts_df.where("subject IS NOT NULL")
        .distinct()
        .join(existing_facts_df, dedupe_keys, "left_anti")
    )
    increments_df = transaction.append(HEALTH_FACTS, new_facts_df).selectExpr(
        *BOARD_HEALTH.key,
        "bigint(is_sighting) AS sightings",
        "bigint(is_invalid IS TRUE) AS invalid",
        "bigint(is_blank) AS blank",
        "bigint(NOT is_sighting) AS urls",
    )

    affected_keys_df = increments_df.select(*BOARD_HEALTH.key).distinct()
    previous_totals_df = transaction.read(BOARD_HEALTH).join(
        affected_keys_df, affected_keys_df.columns, "left_semi"
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in BOARD_HEALTH.key
    )
    transaction.upsert(
        BOARD_HEALTH,
        increments_df.unionByName(previous_totals_df)
        .groupBy(*affected_keys_df.columns)
        .agg(*sum_exprs),
    )


def merge_sightings(transaction: Transaction, offers: DataFrame) -> None:
    """Recompute sighting gaps for a batch's URLs. Each URL's window has at most one row per day."""
    min_max_exprs = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    sightings_df = offers.where("url <> ''").selectExpr(
        "url",
        "date(fetched_at) AS day",
        "fetched_at AS first_at",
        "fetched_at AS last_at",
    )
    daily_df = materialize(sightings_df.groupBy("url", "day").agg(*min_max_exprs))
    timestamps = struct("first_at", "last_at", "back_at")
    stored_df = rows_for(
        daily_df, transaction.read(SIGHTING_DAYS, near=daily_df), "url"
    )
    merged_df = (
        daily_df.unionByName(
            stored_df.withColumn("stored", timestamps), allowMissingColumns=True
        )
        .groupBy("url", "day")
        .agg(*min_max_exprs, F.max("stored").alias("stored"))
        .withColumn(
            "back_at", lead("first_at").over(Window.partitionBy("url").orderBy("day"))
        )
    )
    transaction.upsert(
        SIGHTING_DAYS, merged_df.where(~timestamps.eqNullSafe(col("stored")))
    )

    previous_max_event_time = lit(transaction.notes.get(_LATEST_SIGHTING_KEY)).cast(
        "timestamp_ntz"
    )
    max_event_time = greatest(F.max("last_at"), previous_max_event_time).cast("string")
    transaction.notes[_LATEST_SIGHTING_KEY] = daily_df.agg(max_event_time).first()[0]
