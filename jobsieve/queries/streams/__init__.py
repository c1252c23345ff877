"""Queries that replay a stored backlog through a streaming job and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobsieve import schemas
from jobsieve.operators.applications import with_lineage
from jobsieve.sources.store import Snapshot, Store
from jobsieve.streaming import feedback, monitors, offers, pages
from jobsieve.streaming.runner import replay_as_stream


def stream_offers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed offers into bronze and return the updated table."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.OFFERS, offers.keep_bronze_current
    )
    return snapshot.read(schemas.POSITIONS)


def stream_board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load offers from streamed pages and return bronze."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.BOARD_PAGES, pages.ingest_continuously
    )
    return snapshot.read(schemas.POSITIONS)


def stream_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing card's detail page was fetched within one hour."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.BOARD_PAGES, pages.watch_detail_fetches
    )
    return snapshot.read(schemas.CARD_DETAILS)


def stream_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live shortlist from streamed offers and return it."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.OFFERS, offers.keep_shortlist_current
    )
    return snapshot.read(schemas.LIVE_SHORTLIST)


def stream_new_posting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each new posting that matches a target keyword and is not excluded."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.OFFERS, offers.alert_on_new_postings
    )
    return snapshot.read(schemas.ALERTS)


def stream_board_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and blank offers per board and hour."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.OFFERS, monitors.watch_board_health
    )
    return snapshot.read(schemas.BOARD_HEALTH)


def stream_posting_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expiration times of postings that were not seen for three days."""
    return monitors.find_expirations(
        _process_backlog(spark, data_dir, schemas.OFFERS, monitors.track_sightings)
    )


def stream_review_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed review files and return each score with its source file name."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.REVIEW_FILES, feedback.import_reviews
    )
    scores = snapshot.read(schemas.ASSESSMENTS, bookkeeping=True).where(
        "position_id IS NOT NULL"
    )
    return scores.selectExpr("position_id", "value", "sheet_name AS file_name")


def stream_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each streamed rejection request exactly once and return the application history."""
    snapshot = _process_backlog(
        spark, data_dir, schemas.REJECTION_REQUESTS, feedback.apply_rejections
    )
    return with_lineage(snapshot.read(schemas.APPLICATIONS, bookkeeping=True))


def _process_backlog(
    spark: SparkSession,
    data_dir: str,
    source_table: schemas.Table,
    start_query: Callable[[Store, DataFrame], StreamingQuery],
) -> Snapshot:
    store = Store.scratch(spark, data_dir)
    start_query(
        store, replay_as_stream(store.snapshot(), source_table)
    ).awaitTermination()
    return store.snapshot()
