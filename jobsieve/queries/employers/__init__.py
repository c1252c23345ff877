"""Queries on employers and the table of assessed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.analytics import employers
from jobsieve.plans.refresh import register_companies
from jobsieve.schemas import APPLICATIONS, ASSESSMENTS, COMPANIES, OFFERS, POSITIONS
from jobsieve.sources.store import Store, read_tables


def register_new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unassessed employers found in postings into the companies table and return them."""
    return register_companies(Store.scratch(spark, data_dir))


def company_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate companies whose ambiguous names would cause a refresh to fail."""
    return employers.find_name_conflicts(
        *read_tables(spark, data_dir, COMPANIES, POSITIONS, OFFERS)
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's rating, postings, review scores and applications."""
    tables = read_tables(
        spark, data_dir, COMPANIES, POSITIONS, ASSESSMENTS, APPLICATIONS
    )
    return employers.build_company_scorecard(*tables)


def company_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled employer name to the most likely assessed company."""
    return employers.suggest_company_matches(
        *read_tables(spark, data_dir, POSITIONS, COMPANIES)
    )


def employer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employer name variants, using the most frequent as the canonical name."""
    return employers.cluster_employer_aliases(*read_tables(spark, data_dir, POSITIONS))


def approx_top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume employers that are candidates for an exclusion rule."""
    return employers.find_high_volume_employers(*read_tables(spark, data_dir, OFFERS))
