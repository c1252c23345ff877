"""The daily pipeline, from captured pages to the day's review sheet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_date

from jobsieve.operators.boards import ACTIVE_BOARDS, Board
from jobsieve.plans.ingest import ingest_pages
from jobsieve.plans.refresh import try_refresh
from jobsieve.plans.review import export_sheet
from jobsieve.schemas import BOARD_PAGES
from jobsieve.sources.scratch import scratch_scope
from jobsieve.sources.store import Store


def daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date | None = None,
    boards: Sequence[Board] = ACTIVE_BOARDS,
) -> str:
    """Ingest pages from ``input_dir``, refresh the layers, export the sheet and return its folder.

    ``output_dir`` is the store; tables it does not contain yet are read from ``input_dir``.
    ``run_date`` determines the sheet name and defaults to the latest capture date.

    Each stage is a single idempotent commit, so an interrupted run can simply be restarted.
    If the refresh is rejected, the sheet contains the last successfully published shortlist.
    """
    store = Store(spark, output_dir, input_dir)
    return run_day(store, store.read(BOARD_PAGES), run_date, boards)


def run_day(
    store: Store,
    pages: DataFrame,
    run_date: date | None = None,
    boards: Sequence[Board] = ACTIVE_BOARDS,
) -> str:
    """Run the stages of ``daily_run`` on the given pages, then free their scratch space."""
    with scratch_scope(store.spark):
        ingest_pages(store, pages, boards)
        try_refresh(store)
        return export_sheet(store, run_date or last_day(pages, "fetched_at"))


def last_day(df: DataFrame, column: str) -> date:
    """Return the latest date in ``column``, or today if it has no non-null values."""
    return df.agg(coalesce(F.max(column).cast("date"), current_date())).first()[0]
