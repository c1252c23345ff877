"""Streaming jobs that process user feedback: scored review sheets and rejections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobsieve.plans.rejections import merge_requests
from jobsieve.plans.review import merge_files
from jobsieve.sources.store import Store
from jobsieve.streaming import runner


def import_reviews(
    store: Store, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge returned CSV files into the scores, recording invalid files in ``refused_sheets``."""
    return runner.start(
        store, "reviews", files, partial(merge_files, frequent=True), every
    )


def apply_rejections(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply each rejection request to the application history exactly once."""
    return runner.start(store, "rejections", requests, merge_requests, every)
