"""Tests for application rejections and offer probability."""

import pytest
from jobsieve.operators.applications import reject_applications
from jobsieve.plans.rejections import record_rejections
from jobsieve.queries import statement
from jobsieve.schemas import APPLICATIONS, REJECTION_REQUESTS
from jobsieve.sources.store import Store
from tests.support import day, make_df, make_timestamp, values, write_tables

INTERVAL = ("status", "status_start_date", "status_end_date")
HISTORY = [
    {"sendout_id": sendout_id, "position_id": 1, **dict(zip(INTERVAL, interval))}
    for sendout_id, interval in enumerate(
        [
            ("applied", day(1), day(10)),
            ("interview", day(10), None),
            (None, day(1), None),
        ],
        start=1000,
    )
]


def make_rejection_requests_df(spark, *days):
    rows = [
        {"request_id": n, "position_id": 1, "requested_at": make_timestamp(n)}
        for n in days
    ]
    return make_df(spark, REJECTION_REQUESTS, rows)


def test_each_request_adds_one_rejection_per_closed_status(spark):
    history_df = reject_applications(
        make_df(spark, APPLICATIONS, HISTORY),
        make_rejection_requests_df(spark, 21, 21, 25),
    )
    assert values(history_df, *INTERVAL) == [
        (None, day(1), None),
        ("applied", day(1), day(10)),
        ("interview", day(10), day(21)),
        *[("rejected", day(10), None)] * 2,
        *[("rejected", day(21), None)] * 2,
    ]
    assert values(history_df, "sendout_id") == list(range(1000, 1007))


def test_rejections_can_be_limited_to_newly_closed_statuses(spark):
    history_df = reject_applications(
        make_df(spark, APPLICATIONS, HISTORY),
        make_rejection_requests_df(spark, 25, 21),
        only_newly_closed=True,
    )
    assert values(
        history_df.where("status = 'rejected'"), "origin_id", "request_id"
    ) == [(1001, 21)]


def test_record_rejections_is_idempotent_and_backdates_for_late_requests(
    spark, tmp_path
):
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", applications=HISTORY),
    )
    single_batch_df = reject_applications(
        store.read(APPLICATIONS), make_rejection_requests_df(spark, 5, 25)
    )
    for days in ([25], [5, 25], [5]):
        record_rejections(store, make_rejection_requests_df(spark, *days))
    assert values(store.read(APPLICATIONS), *INTERVAL) == values(
        single_batch_df, *INTERVAL
    )
