"""Tests that compare sketch-based approximate reports with exact counts."""

import re
from collections import defaultdict

import pytest

from jobsieve.analytics.market import estimate_rolling_reach
from jobsieve.schemas import OFFERS, POSITIONS
from tests.support import assert_same_rows, parametrize_queries, read_rows


@parametrize_queries("approx_market_reach")
def test_reach_is_exact_at_low_cardinality(result, data_dir):
    offers_by_board_day = defaultdict(list)
    for offer in read_rows(data_dir, OFFERS):
        offers_by_board_day[
            offer["source_name"] or "", offer["fetched_at"].date()
        ].append(offer)
    expected = []
    for board, day in offers_by_board_day:
        window_offers = [
            o
            for (b, d) in offers_by_board_day
            if b == board and 0 <= (day - d).days < 7
            for o in offers_by_board_day[b, d]
        ]
        urls = {offer["url"] for offer in window_offers} - {None, ""}
        employers = {
            (offer["company_name"] or "").lower().strip(" ") for offer in window_offers
        } - {""}
        expected.append(
            {
                "source_name": board,
                "day": day,
                "urls": len(urls),
                "employers": len(employers),
            }
        )
    assert_same_rows(result.rows, expected)


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    offers_df = spark.range(400_000).selectExpr(
        "string(id) AS url",
        "string(id % 50001) AS company_name",
        "'board' AS source_name",
        "make_timestamp_ntz(2024, 7, 1 + int(id % 2), 0, 0, 0) AS fetched_at",
    )
    estimates_df = estimate_rolling_reach(offers_df)
    first_day, second_day = estimates_df.orderBy("day").collect()
    assert (first_day.urls, second_day.urls) == pytest.approx(
        (200_000, 400_000), rel=0.05
    )
    assert second_day.employers == pytest.approx(50_001, rel=0.05)
    assert_same_rows(
        estimate_rolling_reach(offers_df.union(offers_df).repartition(7)), estimates_df
    )


@parametrize_queries("approx_salary_quantiles")
def test_salary_quantile_rank_error_is_within_one_percent(result, data_dir):
    salaries_by_category = defaultdict(list)
    for posting in read_rows(data_dir, POSITIONS):
        amount_match = re.search(
            "[0-9]+", re.sub("[ \u00a0]", "", posting["salary"] or "")
        )
        if amount_match and 1000 <= int(amount_match[0]) <= 999_999:
            salaries_by_category[posting["category"] or ""].append(int(amount_match[0]))
    quantile_rows = result.rows
    assert {row.category: row.postings for row in quantile_rows} == {
        c: len(salaries_by_category[c]) for c in salaries_by_category
    }
    for row in quantile_rows:
        salaries = salaries_by_category[row.category]
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in salaries
            assert sum(salary < estimate for salary in salaries) <= (
                quantile + 0.01
            ) * len(salaries)
            assert sum(salary <= estimate for salary in salaries) >= (
                quantile - 0.01
            ) * len(salaries)
