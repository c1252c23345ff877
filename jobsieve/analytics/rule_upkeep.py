"""Rule table maintenance reports: the impact of existing rules and gaps in their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode

from jobsieve.functions.postings import parse_skill_set
from jobsieve.operators import rules
from jobsieve.operators.layers import filter_latest_date
from jobsieve.schemas import ATTRIBUTE_COLUMNS

# Suggest excluding a skill once it has enough scored postings and most of them scored low.
LOW_SCORE = 2
MIN_SCORED_POSTINGS = 10
MIN_LOW_SCORE_PERCENT = 70


def filter_rule_impact(silver: DataFrame, filters: DataFrame) -> DataFrame:
    """Count the current postings that each filter rule matches, in total and exclusively."""
    matched = rules.match_filters(filter_latest_date(silver), filters)
    counts = (
        matched.selectExpr(
            "explode_outer(matched_rules) AS id_", "size(matched_rules) = 1 AS sole"
        )
        .groupBy("id_")
        .agg(count("*").alias("matches"), count_if("sole").alias("sole_matches"))
    )
    all_rules = filters.select("id_", rules.is_active_filter().alias("active"))
    return all_rules.join(counts, "id_", "left").fillna(0)


def compute_translation_coverage(
    positions: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return each raw attribute value with its translation.

    ``settled`` is false if the translation is not idempotent (a second pass would change it),
    which indicates chained rules in the wrong order.
    """
    value_counts = (
        rules.trim_attributes(positions)
        .unpivot([], list(ATTRIBUTE_COLUMNS), "attribute", "raw_value")
        .where("raw_value IS NOT NULL")
        .groupBy("attribute", "raw_value")
        .agg(count("*").alias("postings"))
    )
    first_pass = rules.trace_translation(value_counts, translations, "raw_value")
    second_pass = rules.translate_values(
        first_pass.withColumn("again", col("translated")), translations, ["again"]
    )
    return second_pass.selectExpr(
        *first_pass.columns, "again <=> translated AS settled"
    )


def suggest_filter_rules(
    positions: DataFrame, assessments: DataFrame, filters: DataFrame
) -> DataFrame:
    """Summarize posting scores per skill and flag candidates for a new exclusion rule."""
    scored = positions.join(assessments.where("value IS NOT NULL"), "position_id")
    per_skill = (
        scored.select("value", explode(parse_skill_set("key_words")).alias("skill"))
        .groupBy("skill")
        .agg(
            count("*").alias("scored"),
            count_if(col("value") <= LOW_SCORE).alias("low"),
            avg("value").alias("mean_value"),
        )
    )
    exclusion_rules = filters.where("plogic = 'exclude' AND pcolumn = 'key_words'")
    excluded_skills = exclusion_rules.selectExpr(
        "lower(pkey) AS skill", "true AS covered"
    ).distinct()
    is_low_scoring = f"scored >= {MIN_SCORED_POSTINGS} AND 100 * low >= {MIN_LOW_SCORE_PERCENT} * scored"
    return per_skill.join(excluded_skills, "skill", "left").selectExpr(
        *per_skill.columns, f"{is_low_scoring} AND covered IS NULL AS suggested"
    )
