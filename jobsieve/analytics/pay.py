"""Reports on advertised pay by contract type, skill and category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    percentile_approx,
    posexplode,
)

from jobsieve.functions.binding import evaluate_once
from jobsieve.functions.postings import (
    has_ambiguous_ranges,
    parse_pay_ranges,
    parse_skill_set,
    parse_starting_pay,
)
from jobsieve.functions.text import or_blank
from jobsieve.operators import extraction
from jobsieve.operators.boards import ALDER, CEDAR, AlderBoard, CedarBoard

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_HOURLY_RATE_PATTERN = r"(?i)(?:/|per|pro) ?(?:godz|h\b|hour|std|stunde)"


def contract_salaries(
    pages: DataFrame, boards: Sequence[AlderBoard | CedarBoard] = (ALDER, CEDAR)
) -> DataFrame:
    """Extract the numeric pay range per contract type from each posting's latest detail page."""
    contracts = extraction.by_board(boards, lambda board: board.contracts(col("html")))
    captures = extraction.filter_fetched_details(pages).select(
        "url",
        "source_name",
        col("fetched_at").alias("captured_at"),
        contracts.alias("contracts"),
    )
    return (
        extraction.get_latest_per_url(captures)
        .select(
            "url", "source_name", posexplode("contracts").alias("contract_pos", "terms")
        )
        .selectExpr(
            "url",
            "contract_pos",
            "source_name",
            "terms[0] AS contract_type",
            "try_cast(get(terms, 1) AS double) AS pay_from",
            "try_cast(get(terms, 2) AS double) AS pay_to",
        )
    )


def extract_salary_ranges(positions: DataFrame) -> DataFrame:
    """Parse numeric ranges from stored salary text, for use when the raw pages were not retained.

    Ranges from text that can be parsed in two ways are flagged as ``ambiguous``.
    """
    return (
        positions.withColumn("ranges", evaluate_once(parse_pay_ranges("salary")))
        .withColumn("hourly", col("salary").rlike(_HOURLY_RATE_PATTERN))
        .withColumn("ambiguous", has_ambiguous_ranges("salary", col("ranges")))
        .select("*", posexplode("ranges").alias("range_pos", "ends"))
        .where("coalesce(ends[0], ends[1]) IS NOT NULL")
        .selectExpr(
            "position_id",
            "range_pos",
            "ends[0] pay_from",
            "ends[1] pay_to",
            "hourly",
            "ambiguous",
        )
    )


def compute_pay_by_skill(silver: DataFrame) -> DataFrame:
    """Compute starting pay statistics per skill and seniority.

    The median is exact. It is computed from a histogram of pay amounts, which has fewer than a
    million entries per group regardless of the number of postings.
    """
    histogram = (
        _with_starting_pay(silver)
        .withColumn("skill", explode(parse_skill_set("key_words")))
        .groupBy("skill", or_blank("experience").alias("experience"), "pay")
        .count()
    )
    return histogram.groupBy("skill", "experience").agg(
        F.sum("count").alias("postings"),
        F.min("pay").alias("min_pay"),
        F.max("pay").alias("max_pay"),
        expr("sum(pay * count) / sum(count) AS mean_pay"),
        expr("percentile(pay, 0.5, count) AS median_pay"),
    )


def compute_pay_percentiles(positions: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles of starting pay per category."""
    quantiles = percentile_approx("pay", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _with_starting_pay(positions)
        .groupBy(or_blank("category").alias("category"))
        .agg(count("*").alias("postings"), quantiles.alias("band"))
        .selectExpr(
            "category", "postings", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
        )
    )


def _with_starting_pay(postings: DataFrame) -> DataFrame:
    return postings.withColumn(
        "pay", evaluate_once(parse_starting_pay("salary"))
    ).where("pay IS NOT NULL")
