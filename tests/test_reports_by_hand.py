"""Test reports on small synthetic datasets against hand-computed results."""

import pytest

from jobsieve.queries import all_queries
from tests.support import day, make_timestamp, offer, posting, values, write_tables


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        result_df = all_queries()[name](spark, write_tables(tmp_path, **tables))
        return values(result_df, *result_df.columns)

    return run_report


def sightings(**days_by_url):
    return [
        offer(url, make_timestamp(day_number), source_name="elm")
        for url, days in days_by_url.items()
        for day_number in days
    ]


def job(title):
    return {"title": title, "company_name": "A"}


def test_lifetimes_right_censor_active_postings(report):
    offers = sightings(short=[1], longer=[1, 3], young=[4, 5], lasting=[1, 5])
    assert report("posting_lifetimes", offers=offers) == [
        ("elm", 1, 4, 1, 0.75),
        ("elm", 2, 3, 0, 0.75),
        ("elm", 3, 2, 1, 0.375),
        ("elm", 5, 1, 0, 0.375),
    ]


def test_quarantined_url_is_lost_only_if_absent_from_bronze_and_valid_offers(report):
    invalid_fields = {"title": "x" * 501, "source_name": "elm"}
    offers = [
        offer(url, make_timestamp(1), **invalid_fields)
        for url in ("lost", "lost", "mended", "u/1", None)
    ]
    offers += [
        offer("lost", make_timestamp(2), **invalid_fields),
        offer("mended", make_timestamp(2)),
    ]
    assert report("quarantine_losses", offers=offers, positions=[posting(1)]) == [
        ("elm", "title_too_long", 5, 3, 1),
        ("elm", "url_null", 1, 0, 0),
    ]


def test_churn_compares_consecutive_crawl_days(report):
    offers = sightings(stays=[1, 1, 2, 5], returns=[1, 5], once=[2])
    assert report("daily_market_churn", offers=offers) == [
        ("elm", day(1), 2, 2, 0, 0, 0),
        ("elm", day(2), 2, 1, 1, 0, 1),
        ("elm", day(5), 2, 0, 1, 1, 1),
    ]


def test_reverted_content_creates_new_version(report):
    offers = [
        offer("u", make_timestamp(n), **job(title))
        for n, title in enumerate("aaba", start=1)
    ]
    assert report("offer_versions", offers=offers + offers[:1]) == [
        ("u", 1, "a", "A", None, None, make_timestamp(1), make_timestamp(3), 2),
        ("u", 2, "b", "A", None, None, make_timestamp(3), make_timestamp(4), 1),
        ("u", 3, "a", "A", None, None, make_timestamp(4), None, 1),
    ]


def test_shortlist_changes_reports_every_change_type(report):
    positions = [posting(1, **job("a")), posting(2, **job("b")), posting(3, **job("c"))]
    positions.append(posting(4, date_registered=day(0), **job("d")))
    title_by_url = {"u/0": "c", "u/1": "a", "u/3": "c", "u/4": "d"}
    offers = [
        offer(url, make_timestamp(2), **job(title))
        for url, title in title_by_url.items()
    ]
    assert report("shortlist_changes", positions=positions, offers=offers) == [
        ("u/0", "c", "A", "new"),
        ("u/1", "a", "A", "kept"),
        ("u/2", "b", "A", "not_seen"),
        ("u/3", "c", "A", "displaced"),
        ("u/4", "d", "A", "returned"),
    ]


def test_backfill_falls_back_to_previous_day_when_only_superseded_posting_is_crawled(
    report,
):
    observations = [
        ("u/5", 2, "a"),
        ("u/7", 2, "b"),
        ("u/4", 3, "a"),
        ("u/5", 3, "a"),
        ("u/5", 4, "a"),
    ]
    offers = [
        offer(url, make_timestamp(n), **job(title)) for url, n, title in observations
    ]
    assert report(
        "shortlist_backfill", positions=[posting(5, **job("a"))], offers=offers
    ) == [
        (day(2), "u/5", "a", "A"),
        (day(2), "u/7", "b", "A"),
        (day(3), "u/4", "a", "A"),
        (day(4), "u/4", "a", "A"),
    ]
