"""Queries that load bronze and audit the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from jobsieve.analytics import crawl
from jobsieve.operators.boards import choose_board
from jobsieve.operators.constraints import CONSTRAINTS, check_constraints
from jobsieve.operators.validation import split_invalid
from jobsieve.plans import daily, ingest, review
from jobsieve.schemas import (
    ASSESSMENTS,
    BOARD_PAGES,
    OFFERS,
    POSITIONS,
    QUARANTINE,
    REVIEW_FILES,
    TABLES,
)
from jobsieve.sources.scratch import new_scratch_path
from jobsieve.sources.sheets import read_sheet
from jobsieve.sources.store import Store, open_tables, read_tables

SELECTED_BOARDS = ("birch=https://jobs.birch.example", "cedar", "dogwood", "elm")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, from page ingestion to export, and return the review sheet."""
    return read_sheet(
        spark, daily.daily_run(spark, data_dir, new_scratch_path(spark, "store"))
    )


def daily_run_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze, scores and sheet after each of two daily runs, importing reviews in between."""
    store = Store.scratch(spark, data_dir)
    pages = store.read(BOARD_PAGES)
    latest_date = daily.last_day(pages, "fetched_at")
    fetch_date = to_date("fetched_at")
    first_run = _run_and_report(
        1, store, pages.where(fetch_date < latest_date), latest_date - timedelta(days=1)
    )
    review.import_files(store, store.read(REVIEW_FILES))
    return first_run.union(
        _run_and_report(2, store, pages.where(fetch_date == latest_date), latest_date)
    )


def board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured pages of the active boards and return bronze."""
    store = Store.scratch(spark, data_dir)
    ingest.ingest_pages(store, store.read(BOARD_PAGES))
    return store.read(POSITIONS)


def ingest_chosen_boards(
    spark: SparkSession, data_dir: str, board_specs: Sequence[str] = SELECTED_BOARDS
) -> DataFrame:
    """Ingest pages for the given boards (``name`` or ``name=base_url``) and return bronze."""
    store = Store.scratch(spark, data_dir)
    ingest.ingest_pages(
        store, store.read(BOARD_PAGES), list(map(choose_board, board_specs))
    )
    return store.read(POSITIONS)


def offers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracted offers into bronze and return the updated table."""
    store = Store.scratch(spark, data_dir)
    ingest.load_offers(store, store.read(OFFERS))
    return store.read(POSITIONS)


def offers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine offers that fail bronze validation and return them with the failure reasons."""
    store = Store.scratch(spark, data_dir)
    with store.transaction() as transaction:
        _, invalid = split_invalid(transaction.read(OFFERS))
        ingest.quarantine(transaction, invalid)
    return store.read(QUARANTINE).select(
        "source_name", "listing_url", "fetched_at", "card_pos", "url", "reasons"
    )


def quarantine_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per board, the validation failures that stop postings from ever reaching bronze."""
    return crawl.quarantine_losses(*read_tables(spark, data_dir, OFFERS, POSITIONS))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, unique and foreign key constraint."""
    snapshot = open_tables(spark, data_dir)
    table_names = {constraint.table for constraint in CONSTRAINTS}
    return check_constraints(
        {name: snapshot.read(TABLES[name]) for name in table_names}
    )


def _run_and_report(
    run_no: int, store: Store, pages: DataFrame, run_date: date
) -> DataFrame:
    sheet = read_sheet(store.spark, daily.run_day(store, pages, run_date))
    return (
        store.read(POSITIONS)
        .join(store.read(ASSESSMENTS), "position_id", "left")
        .join(
            sheet.selectExpr("position_id", "true AS on_sheet"), "position_id", "left"
        )
        .selectExpr(
            f"{run_no} AS run_no",
            "url",
            "position_id",
            "title",
            "k_words_desc",
            "date_registered",
            "value",
            "on_sheet IS NOT NULL AS on_sheet",
        )
    )
