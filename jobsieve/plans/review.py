"""Export the shortlist for scoring and import the returned scores."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.operators import reviews
from jobsieve.operators.skew import ensure_min_parallelism, repartition_across_cores
from jobsieve.plans.refresh import read_published_gold
from jobsieve.schemas import ASSESSMENTS, POSITION_IDS, POSITIONS, REFUSED_SHEETS
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize
from jobsieve.sources.sheets import sheet_name, write_sheet
from jobsieve.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)


def export_sheet(
    store: Store, run_date: date, shortlist: DataFrame | None = None
) -> str:
    """Write a shortlist (by default the published one) as the day's sheet and return its folder.

    Once complete, it supersedes any earlier sheet for that date. The earlier files are left
    untouched, since a reviewer may still be entering scores in them.
    """
    name = sheet_name(run_date)
    with store.transaction() as transaction:
        if shortlist is None:
            shortlist = read_published_gold(transaction)
        transaction.notes[name] = f"{transaction.new_folder('sheets')}/{name}"
        folder = get_sheet_folder(transaction, run_date)
        write_sheet(
            reviews.review_sheet(shortlist, transaction.read(ASSESSMENTS)), folder
        )
    return folder


def get_sheet_folder(snapshot: Snapshot, run_date: date) -> str | None:
    """Return the folder of the sheet for ``run_date``, or None if none was exported."""
    folder = snapshot.notes.get(sheet_name(run_date))
    return folder and snapshot.locate(folder)


def stage_files(store: Store, files: DataFrame) -> DataFrame:
    """Return typed records from the parseable CSV files; record the rest in ``refused_sheets``."""
    records_df = materialize(reviews.parse_sheets(ensure_min_parallelism(files)))
    rejected_df = reviews.find_sheet_errors(records_df)
    with store.transaction() as transaction:
        report_rejected_sheets(transaction, rejected_df)
    return reviews.drop_rejected_sheets(records_df, rejected_df)


def import_files(store: Store, files: DataFrame) -> None:
    """Import scores from returned CSV files, accepting or rejecting each file as a whole."""
    with store.transaction() as transaction:
        merge_files(transaction, files)


def merge_files(
    transaction: Transaction, files: DataFrame, *, frequent: bool = False
) -> None:
    """Merge returned CSV files, deduplicating repeated deliveries of the same file."""
    deduped_df = repartition_across_cores(files, "file_name").dropDuplicates(
        ["file_name", "returned_at"]
    )
    merge_sheets(transaction, reviews.parse_sheets(deduped_df), frequent=frequent)


def merge_sheets(
    transaction: Transaction, records: DataFrame, *, frequent: bool = False
) -> None:
    """Upsert scores from valid sheets and record rejected sheets in ``refused_sheets``.

    Each score tracks its source sheet, so an older sheet never overwrites a newer one. Bronze is
    partitioned by URL, so validating ids requires a full scan. A ``frequent`` job instead maintains
    a copy partitioned by id and reads only the ranges that its sheets reference.
    """
    scores_df = materialize(reviews.extract_scores(records))
    if frequent:
        transaction.mirror(POSITIONS, POSITION_IDS)
    positions_df = (
        transaction.read(POSITION_IDS, near=scores_df)
        if frequent
        else transaction.read(POSITIONS)
    )
    rejected_df = materialize(reviews.refused_sheets(scores_df, positions_df))
    accepted_df = reviews.drop_rejected_sheets(scores_df, rejected_df)

    def upsert_scores() -> None:
        stored_df = transaction.read(ASSESSMENTS, bookkeeping=True, near=scores_df)
        latest_df = reviews.drop_superseded_scores(
            reviews.get_latest_scores(accepted_df), stored_df
        )
        transaction.upsert(ASSESSMENTS, latest_df)

    valid_sheets_df = accepted_df.select("sheet_name").distinct()
    corrected_df = transaction.read(REFUSED_SHEETS).join(
        valid_sheets_df, "sheet_name", "left_semi"
    )
    results_df = rejected_df.union(
        corrected_df.selectExpr("sheet_name", "'ok'", "NULL")
    )
    run_concurrently(
        records.sparkSession,
        upsert_scores,
        lambda: report_rejected_sheets(transaction, results_df),
    )


def report_rejected_sheets(
    transaction: Transaction, validation_results: DataFrame
) -> None:
    """Record rejected sheets in ``refused_sheets`` and log the count for each rejection reason."""
    rejected_df = transaction.upsert(REFUSED_SHEETS, validation_results).where(
        REFUSED_SHEETS.shown
    )
    table_path = transaction.locate(REFUSED_SHEETS.name)
    for reason, count, example_sheet in (
        rejected_df.groupBy("verdict").agg(F.count("*"), F.min("sheet_name")).collect()
    ):
        log.warning(
            "%d sheets, such as %s, are refused for %s; see %s",
            count,
            example_sheet,
            reason,
            table_path,
        )
