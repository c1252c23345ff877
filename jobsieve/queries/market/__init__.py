"""Queries on the job market: boards, skills and salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.analytics import market, pay, skills
from jobsieve.operators.layers import build_silver
from jobsieve.schemas import OFFERS, POSITIONS, TRANSLATION_RULES
from jobsieve.sources.store import read_tables


def market_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and employers by board, seniority and contract type, with all subtotals."""
    return market.compute_market_breakdown(_load_silver(spark, data_dir))


def cross_board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs shared by each pair of boards, to assess which are worth crawling."""
    return market.compute_board_overlap(*read_tables(spark, data_dir, POSITIONS))


def daily_market_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and removed postings per board and day."""
    return market.compute_daily_churn(*read_tables(spark, data_dir, OFFERS))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and employers per board over a rolling seven-day window."""
    return market.estimate_rolling_reach(*read_tables(spark, data_dir, OFFERS))


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored skill lists into one row per posting and skill."""
    return skills.posting_skills(*read_tables(spark, data_dir, POSITIONS))


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly demand for each skill."""
    return skills.compute_weekly_demand(*read_tables(spark, data_dir, OFFERS))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that frequently co-occur in postings."""
    return skills.find_frequent_skill_sets(*read_tables(spark, data_dir, POSITIONS))


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored salary strings from all boards into numeric ranges."""
    return pay.extract_salary_ranges(*read_tables(spark, data_dir, POSITIONS))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advertised starting salaries by skill and seniority."""
    return pay.compute_pay_by_skill(_load_silver(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles for each job category."""
    return pay.compute_pay_percentiles(*read_tables(spark, data_dir, POSITIONS))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(*read_tables(spark, data_dir, POSITIONS, TRANSLATION_RULES))
