"""Application status history: one row per status interval, open while its end date is null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr, struct, trim

from jobsieve.operators.ids import assign_ids
from jobsieve.operators.skew import lookup_join, salted_join
from jobsieve.schemas import APPLICATIONS, FIRST_SENDOUT_ID
from jobsieve.sources.scratch import materialize

COMMENT_PREVIEW_LENGTH = 200

_DISPLAY_COLUMNS = (
    "title",
    "status",
    "company_name",
    "salary",
    "status_start_date",
    "status_end_date",
    f"substring(comments, 1, {COMMENT_PREVIEW_LENGTH}) AS comments",
)
_IS_CLOSABLE = "coalesce(status_end_date IS NULL AND status <> 'rejected', false)"


def application_history(applications: DataFrame, positions: DataFrame) -> DataFrame:
    """Return every status with its posting's title, employer and salary from the bronze layer."""
    return _join_postings(applications, positions).selectExpr(*_DISPLAY_COLUMNS)


def get_open_applications(applications: DataFrame) -> DataFrame:
    """Return the statuses with no end date, including open rejections."""
    return applications.where("status_end_date IS NULL")


def sort_by_status_and_date(statuses: DataFrame) -> DataFrame:
    """Sort by status descending, then start date ascending, treating null as the greatest value.

    The id breaks ties, so that the sort can spread equal statuses across partitions.
    """
    return statuses.orderBy(
        desc_nulls_first("status"), asc_nulls_last("status_start_date"), "sendout_id"
    )


def active_applications(applications: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the open statuses with their postings, sorted by status and start date for review."""
    joined = _join_postings(get_open_applications(applications), positions)
    trimmed = joined.withColumns(
        {name: trim(name) for name in ("title", "company_name")}
    )
    return sort_by_status_and_date(trimmed).selectExpr("position_id", *_DISPLAY_COLUMNS)


def reject_applications(
    applications: DataFrame, requests: DataFrame, *, only_newly_closed: bool = False
) -> DataFrame:
    """Return the full history after upserting the rows from ``compute_rejection_changes``."""
    changes = compute_rejection_changes(
        applications, requests, only_newly_closed=only_newly_closed
    )
    unchanged = applications.join(changes, "sendout_id", "left_anti")
    return with_lineage(unchanged.unionByName(changes, allowMissingColumns=True))


def compute_rejection_changes(
    applications: DataFrame,
    requests: DataFrame,
    *,
    only_newly_closed: bool = False,
    highest_id: int | None = None,
) -> DataFrame:
    """Return the rows that rejection requests update or insert.

    A posting's open statuses are closed on the date of its earliest request. Each request then
    inserts an open 'rejected' row for every closed status of the posting, however old. With
    ``only_newly_closed``, only the earliest request inserts rows, and only for statuses it closed.

    Dates set by a request are flagged with ``dated_by_request``, so that a late-arriving request
    with an earlier date can backdate them. If the history's ``highest_id`` is given,
    ``applications`` may be any subset of the history that contains the requested postings.
    """
    missing_columns = {
        name: dtype
        for name, dtype in APPLICATIONS.bookkeeping.items()
        if name not in applications.columns
    }
    history = applications.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {missing_columns[name]}) AS {name}"
            for name in missing_columns
        ),
    )
    requests = requests.where("position_id IS NOT NULL")
    earliest_request = F.min(struct("requested_at", "request_id", "comment")).alias(
        "request"
    )
    matched_statuses = lookup_join(
        history,
        requests.groupBy("position_id").agg(earliest_request),
        "position_id",
        "inner",
    )
    closed = materialize(_close_open_statuses(matched_statuses))

    if only_newly_closed:
        source_statuses = closed.where("just_closed")
    else:
        distinct_requests = requests.dropDuplicates(["request_id"]).select(
            "position_id", struct("request_id", "comment").alias("request")
        )
        ended_statuses = closed.where("status_end_date IS NOT NULL").drop("request")
        source_statuses = salted_join(
            ended_statuses, distinct_requests, "position_id", spread_by="sendout_id"
        )
    rejections = source_statuses.selectExpr(
        "position_id",
        "applied_date",
        "'rejected' AS status",
        "status_end_date AS status_start_date",
        "hr_person",
        "other_people",
        "request.comment AS comments",
        "sendout_id AS origin_id",
        "request.request_id",
        "dated_by_request",
    )
    existing = history if highest_id is None else highest_id
    inserts = assign_ids(
        rejections,
        existing,
        "sendout_id",
        ["origin_id", "request_id"],
        FIRST_SENDOUT_ID,
    )
    updates = closed.where("just_closed OR backdated").select(*history.columns)
    return updates.unionByName(inserts, allowMissingColumns=True)


def with_lineage(history: DataFrame) -> DataFrame:
    """Return the history with each row's source row (``origin_id``) and ``request_id``."""
    origin_expr = "coalesce(origin_id, sendout_id) AS origin_id"
    return history.selectExpr(*APPLICATIONS.columns, origin_expr, "request_id")


def _join_postings(applications: DataFrame, positions: DataFrame) -> DataFrame:
    postings = positions.select("position_id", "title", "company_name", "salary")
    return lookup_join(applications, postings, "position_id")


def _close_open_statuses(matched_statuses: DataFrame) -> DataFrame:
    request_date = "CAST(request.requested_at AS date)"
    should_backdate_end = (
        f"dated_by_request AND request_id IS NULL AND status_end_date > {request_date}"
    )
    should_backdate_start = f"dated_by_request AND request_id IS NOT NULL AND status_start_date > {request_date}"
    updates = {
        "just_closed": _IS_CLOSABLE,
        "backdated": f"({should_backdate_end}) OR ({should_backdate_start})",
        "status_start_date": f"if({should_backdate_start}, {request_date}, status_start_date)",
        "status_end_date": f"if({_IS_CLOSABLE} OR ({should_backdate_end}), {request_date}, status_end_date)",
        "dated_by_request": f"{_IS_CLOSABLE} OR dated_by_request",
    }
    return matched_statuses.withColumns(
        {name: expr(sql) for name, sql in updates.items()}
    )
