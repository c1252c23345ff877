"""Queries on the lifecycle of individual postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.analytics import history
from jobsieve.schemas import OFFERS, POSITIONS
from jobsieve.sources.store import read_tables


def posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive days during which each posting was online."""
    return history.compute_active_periods(*read_tables(spark, data_dir, OFFERS))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting survival curves per board, which indicate how soon to apply."""
    return history.compute_survival_curves(*read_tables(spark, data_dir, OFFERS))


def offer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each posting's version history; bronze retains only the first version."""
    return history.build_version_history(*read_tables(spark, data_dir, OFFERS))


def bronze_content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze fields that no longer match the board's current content."""
    return history.detect_content_drift(
        *read_tables(spark, data_dir, POSITIONS, OFFERS)
    )


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reposts by transitively linking retitled and reworded copies."""
    return history.cluster_reposts(*read_tables(spark, data_dir, POSITIONS))
