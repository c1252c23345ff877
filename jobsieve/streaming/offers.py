"""Streaming jobs for offers: bronze ingestion, the live shortlist and alerts on new postings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.binding import evaluate_once
from jobsieve.functions.postings import NO_TAGS, extract_keyword_tags
from jobsieve.operators import layers
from jobsieve.operators.dedupe import HAS_JOB_KEY, select_survivors
from jobsieve.operators.skew import rows_for
from jobsieve.operators.validation import filter_valid_offers
from jobsieve.plans.ingest import merge_offers
from jobsieve.schemas import (
    ALERTS,
    CURRENT_POSTINGS,
    FILTER_RULES,
    LIVE_SHORTLIST,
    POSITIONS,
    POSTINGS_BY_JOB,
    TRANSLATION_RULES,
)
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Snapshot, Store, Transaction
from jobsieve.streaming import runner

# Commit metadata keys for the bronze folders and latest date that `current_postings` derives from.
_BASIS = "current_postings_basis"
_DAY = "current_postings_day"


def keep_bronze_current(
    store: Store, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert offers into bronze as they arrive. IDs never change once assigned."""
    return runner.start(
        store, "bronze", offers, partial(merge_offers, revise=True), every
    )


def keep_shortlist_current(
    store: Store, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert offers into bronze, and publish ``live_shortlist`` in the same commit."""
    return runner.start(store, "shortlist", offers, merge_into_shortlist, every)


def alert_on_new_postings(
    store: Store, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new postings that are tagged and not excluded to ``alerts``, once per URL."""
    return runner.start(store, "alerts", offers, merge_alerts, every)


def merge_into_shortlist(transaction: Transaction, offers: DataFrame) -> None:
    """Ingest a batch and refresh the shortlist, deduplicating only the affected jobs.

    A job's other postings are looked up in ``postings_by_job``, a projection of bronze partitioned
    by job. It is fully scanned only on the first run, after another writer has modified bronze, or
    when every current posting is superseded and the latest date moves backwards.
    """
    metadata = transaction.notes
    is_in_sync = metadata.get(_BASIS) == transaction.folders(POSITIONS)
    previous_df = transaction.read(POSITIONS, near=offers) if is_in_sync else None
    changed_df = merge_offers(transaction, offers, revise=True)

    if is_in_sync:
        new_df = _to_postings_by_job(changed_df)
        old_keys_df = _to_postings_by_job(
            previous_df.join(changed_df, "position_id", "left_semi")
        ).select(*POSTINGS_BY_JOB.key)
        tombstones_df = old_keys_df.join(
            new_df, old_keys_df.columns, "left_anti"
        ).withColumn("has_left", lit(True))
        upserted_df = transaction.upsert(
            POSTINGS_BY_JOB, new_df.unionByName(tombstones_df, allowMissingColumns=True)
        )
        affected_df = rows_for(
            upserted_df, transaction.read(POSTINGS_BY_JOB, near=upserted_df), "job"
        )
        affected_jobs_df = upserted_df.select("job").distinct()
        unaffected_df = transaction.read(CURRENT_POSTINGS).join(
            affected_jobs_df, "job", "left_anti"
        )
        current_df, latest_date = _get_latest_date_rows(
            _deduplicate_by_job(affected_df).unionByName(unaffected_df)
        )
    else:
        transaction.replace(
            POSTINGS_BY_JOB, _to_postings_by_job(transaction.read(POSITIONS))
        )
    if not is_in_sync or latest_date < metadata[_DAY]:
        current_df, latest_date = _get_latest_date_rows(
            _deduplicate_by_job(transaction.read(POSTINGS_BY_JOB))
        )
    metadata[_BASIS], metadata[_DAY] = transaction.folders(POSITIONS), latest_date

    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(
            LIVE_SHORTLIST, _apply_exclusion_rules(transaction, current_df)
        ),
        lambda: transaction.replace(CURRENT_POSTINGS, current_df),
    )


def merge_alerts(transaction: Transaction, offers: DataFrame) -> None:
    """Append the earliest qualifying offer for each URL not already in bronze or ``alerts``."""
    filtered_df = _apply_exclusion_rules(transaction, filter_valid_offers(offers))
    tagged_df = filtered_df.withColumn(
        "k_words_desc", evaluate_once(extract_keyword_tags("description"))
    )
    qualifying_df = tagged_df.where(col("k_words_desc") != NO_TAGS)
    earliest_offer = F.min(struct("fetched_at", "title", "k_words_desc")).alias("offer")
    positions_df, alerts_df = (
        transaction.read(table, near=offers) for table in (POSITIONS, ALERTS)
    )
    existing_urls_df = rows_for(
        offers, positions_df.select("url").union(alerts_df.select("url")), "url"
    )
    new_alerts_df = (
        qualifying_df.groupBy("url")
        .agg(earliest_offer)
        .join(existing_urls_df, "url", "left_anti")
    )
    transaction.append(ALERTS, new_alerts_df.select("url", "offer.*"))


def _apply_exclusion_rules(snapshot: Snapshot, postings_df: DataFrame) -> DataFrame:
    translation_rules_df = snapshot.read(TRANSLATION_RULES)
    filter_rules_df = snapshot.read(FILTER_RULES)
    return layers.apply_filter_rules(
        postings_df, translation_rules_df, filter_rules_df
    ).where("NOT excluded")


def _deduplicate_by_job(postings_df: DataFrame) -> DataFrame:
    return select_survivors(postings_df, CURRENT_POSTINGS.columns).drop("copies")


def _get_latest_date_rows(deduplicated_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the rows with the latest registration date, and that date as a string ('' if none)."""
    deduplicated_df = materialize(deduplicated_df)
    (latest_date,) = deduplicated_df.agg(F.max("date_registered")).first()
    return deduplicated_df.where(col("date_registered") == latest_date), str(
        latest_date or ""
    )


def _to_postings_by_job(postings_df: DataFrame) -> DataFrame:
    # Hash collisions are harmless: they only cause both jobs to be reprocessed together.
    job_hash = expr(f"xxhash64(title, company_name, if({HAS_JOB_KEY}, NULL, url))")
    return (
        layers.tag_keywords(postings_df)
        .withColumn("job", job_hash)
        .select(*POSTINGS_BY_JOB.columns)
    )
