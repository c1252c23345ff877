"""Record rejections in the stored application history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, localtimestamp

from jobsieve.operators.applications import compute_rejection_changes
from jobsieve.schemas import APPLICATIONS, APPLIED_REQUESTS
from jobsieve.session import run_concurrently
from jobsieve.sources.store import Store, Transaction


def record_rejections(
    store: Store, requests: DataFrame, *, only_newly_closed: bool = False
) -> None:
    """Close the requested postings' open statuses and append their rejections, in one commit."""
    with store.transaction() as transaction:
        merge_requests(transaction, requests, only_newly_closed=only_newly_closed)


def reject_posting(
    store: Store,
    position_id: int,
    comment: str | None = None,
    *,
    only_newly_closed: bool = False,
) -> None:
    """Record one rejection as of today. A negative request id avoids colliding with ingested ids."""
    with store.transaction() as transaction:
        request_df = transaction.read(APPLIED_REQUESTS).agg(
            expr("least(min(request_id), 0) - 1 AS request_id"),
            lit(position_id).alias("position_id"),
            lit(comment).alias("comment"),
            localtimestamp().alias("requested_at"),
        )
        merge_requests(transaction, request_df, only_newly_closed=only_newly_closed)


def merge_requests(
    transaction: Transaction, requests: DataFrame, *, only_newly_closed: bool = False
) -> None:
    """Apply the requests not yet in ``applied_requests`` and record them there."""
    applied_df = transaction.read(APPLIED_REQUESTS, near=requests)
    new_df = requests.dropDuplicates(["request_id"]).join(
        applied_df, "request_id", "left_anti"
    )
    pending_df, highest_id = run_concurrently(
        requests.sparkSession,
        lambda: transaction.append(APPLIED_REQUESTS, new_df),
        lambda: transaction.highest_id(APPLICATIONS),
    )
    history_df = transaction.read(APPLICATIONS, bookkeeping=True, near=pending_df)
    changes_df = compute_rejection_changes(
        history_df,
        pending_df,
        only_newly_closed=only_newly_closed,
        highest_id=highest_id,
    )
    transaction.upsert(APPLICATIONS, changes_df)
