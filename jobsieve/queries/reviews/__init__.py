"""Queries that export and import review sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import reviews
from jobsieve.operators.skew import ensure_min_parallelism
from jobsieve.plans import catalog, daily, review
from jobsieve.schemas import (
    ASSESSMENTS,
    POSITIONS,
    REVIEW_FILES,
    REVIEW_ROWS,
    SHEET_RECORD_TYPES,
)
from jobsieve.sources.scratch import materialize
from jobsieve.sources.sheets import read_sheet
from jobsieve.sources.store import Store, read_tables


def review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shortlist with existing scores as a dated CSV sheet and read it back."""
    store = Store.scratch(spark, data_dir)
    layers = catalog.get_current_layers(store.snapshot())
    run_date = daily.last_day(layers.bronze, "date_registered")
    return read_sheet(spark, review.export_sheet(store, run_date, layers.gold))


def review_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the reviewed CSV files and return the stored scores."""
    store = Store.scratch(spark, data_dir)
    review.import_files(store, store.read(REVIEW_FILES))
    return store.read(ASSESSMENTS).where("position_id IS NOT NULL")


def review_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable review files into typed staging rows."""
    store = Store.scratch(spark, data_dir)
    staged = review.stage_files(store, store.read(REVIEW_FILES))
    return staged.selectExpr(
        "sheet_name AS file_name", "record_no", *SHEET_RECORD_TYPES
    )


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each review file can be imported, with the reason for any rejection."""
    files, positions = read_tables(spark, data_dir, REVIEW_FILES, POSITIONS)
    scores = materialize(
        reviews.extract_scores(reviews.parse_sheets(ensure_min_parallelism(files)))
    )
    rejected = reviews.refused_sheets(scores, positions).withColumnRenamed(
        "sheet_name", "file_name"
    )
    return (
        files.select("file_name")
        .join(rejected, "file_name", "left")
        .fillna("ok", "verdict")
    )


def assessments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged review rows into the assessments table and report each row's outcome."""
    store = Store.scratch(spark, data_dir)
    before = store.read(ASSESSMENTS)
    with store.transaction() as transaction:
        review.merge_sheets(transaction, transaction.read(REVIEW_ROWS))
    after = store.snapshot().read(ASSESSMENTS, bookkeeping=True)
    return reviews.upsert_assessments(before, after.where("sheet_name IS NOT NULL"))
