"""Queries on submitted job applications and their status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from jobsieve.operators.applications import with_lineage
from jobsieve.plans import catalog
from jobsieve.plans.rejections import record_rejections
from jobsieve.schemas import APPLICATIONS, POSITIONS, REJECTION_REQUESTS
from jobsieve.sources.store import Store, open_tables, read_tables


def application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status history with the posting's title, employer and salary."""
    catalog.register_applications(open_tables(spark, data_dir))
    return spark.table("application_history")


def active_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open application statuses in follow-up order."""
    catalog.register_applications(open_tables(spark, data_dir))
    return spark.table("active_applications")


def reject_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rejection per request for every closed status and return the application history."""
    return _run_rejections(spark, data_dir, only_newly_closed=False)


def reject_applications_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejections only for the statuses each request closes and return the history."""
    return _run_rejections(spark, data_dir, only_newly_closed=True)


def _run_rejections(
    spark: SparkSession, data_dir: str, *, only_newly_closed: bool
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    record_rejections(
        store, store.read(REJECTION_REQUESTS), only_newly_closed=only_newly_closed
    )
    return with_lineage(store.snapshot().read(APPLICATIONS, bookkeeping=True))
