"""Queries that infer missing labels, similarities and clusters for postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.functions.postings import seniority_by_words
from jobsieve.learning import (
    keywords,
    near_duplicates,
    predictions,
    recommend,
    segments,
    vacancies,
)
from jobsieve.operators.layers import build_silver
from jobsieve.schemas import ASSESSMENTS, COMPANIES, POSITIONS, TRANSLATION_RULES
from jobsieve.sources.store import read_tables


def infer_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each posting's seniority using fixed keyword rules."""
    (positions,) = read_tables(spark, data_dir, POSITIONS)
    seniority = seniority_by_words("title", "description")
    return positions.select("position_id", seniority.alias("seniority"))


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each silver posting's seniority, training on the boards that provide it."""
    silver = build_silver(*read_tables(spark, data_dir, POSITIONS, TRANSLATION_RULES))
    return predictions.classify_seniority(silver).predictions


def predict_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's review score, training on the existing scores."""
    tables = read_tables(spark, data_dir, POSITIONS, ASSESSMENTS)
    return predictions.predict_scores(*tables).predictions


def estimate_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each posting's starting salary, training on the postings that list one."""
    return predictions.estimate_pay(
        *read_tables(spark, data_dir, POSITIONS)
    ).predictions


def posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into ten job segments based on their skills."""
    return segments.posting_segments(*read_tables(spark, data_dir, POSITIONS))


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate reposts that exact deduplication misses."""
    return near_duplicates.find_near_duplicates(
        *read_tables(spark, data_dir, POSITIONS)
    )


def similar_to_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current, unscored posting to the liked posting with the most similar skills."""
    return recommend.similar_to_liked(
        *read_tables(spark, data_dir, POSITIONS, ASSESSMENTS)
    )


def match_vacancies_across_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve postings to vacancies despite differing titles, language, wording or employer names."""
    return vacancies.match_vacancies(
        *read_tables(spark, data_dir, POSITIONS, COMPANIES)
    )


def discover_skill_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skill and requirement phrases from descriptions and group their synonyms."""
    return keywords.discover_keywords(*read_tables(spark, data_dir, POSITIONS))
