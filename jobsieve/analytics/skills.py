"""Skill analytics: skills per posting, weekly demand and frequent skill sets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    size,
    sort_array,
    unix_date,
    zeroifnull,
)

from jobsieve.functions.binding import bind, evaluate_once
from jobsieve.functions.lists import format_list
from jobsieve.functions.postings import parse_skill_list, parse_skill_set
from jobsieve.operators.skew import lookup_join
from jobsieve.sources.scratch import materialize

MIN_SUPPORT_PERCENT = 1
MIN_SUPPORT_POSTINGS = 10


def posting_skills(positions: DataFrame) -> DataFrame:
    """Return one row per posting and distinct skill, with the index of its first occurrence."""
    indexed_skills = bind(
        parse_skill_list("key_words"),
        """skills -> transform(
            array_distinct(array_remove(skills, '')),
            skill -> struct(
                skill AS skill, int(array_position(skills, skill)) - 1 AS first_pos))""",
    )
    return positions.select("position_id", inline(indexed_skills))


def with_skills(postings: DataFrame) -> DataFrame:
    """Add a sorted, deduplicated ``skills`` array and drop postings without skills."""
    return postings.withColumn(
        "skills", evaluate_once(parse_skill_set("key_words"))
    ).where("size(skills) > 0")


def compute_weekly_demand(offers: DataFrame) -> DataFrame:
    """Count distinct postings per week and skill, with their share and the prior week's count."""
    week_start = expr("date_sub(date(fetched_at), weekday(fetched_at)) AS week_start")
    weekly_postings = (
        offers.where("url <> ''").select(week_start, "url", "key_words").distinct()
    )
    # Append an empty sentinel skill to every posting to get weekly totals in the same aggregation.
    skills = array_append(parse_skill_set("key_words"), "")
    counts = materialize(
        weekly_postings.select("week_start", "url", explode(skills).alias("skill"))
        .groupBy("week_start", "skill")
        .agg(count_distinct("url").alias("postings"))
    )
    totals = counts.where("skill = ''").selectExpr(
        "week_start", "postings AS all_postings"
    )
    skill_window = Window.partitionBy("skill").orderBy(unix_date("week_start"))
    previous_week_window = skill_window.rangeBetween(-7, -7)
    return lookup_join(counts.where("skill <> ''"), totals, "week_start").select(
        "week_start",
        "skill",
        "postings",
        expr("postings / all_postings AS share"),
        zeroifnull(F.sum("postings").over(previous_week_window)).alias(
            "previous_postings"
        ),
    )


def find_frequent_skill_sets(positions: DataFrame) -> DataFrame:
    """Find frequent itemsets of two or more skills with FP-Growth and compute their lift."""
    baskets = materialize(with_skills(positions).select("skills"))
    total = baskets.count()
    min_support_count = max(
        MIN_SUPPORT_POSTINGS, math.ceil(total * MIN_SUPPORT_PERCENT / 100)
    )
    if total < min_support_count:
        itemsets = baskets.selectExpr("skills AS items", "bigint(0) AS freq").limit(0)
    else:
        # Subtract 0.5 so that floating-point error cannot raise the minimum count by one.
        fp_growth = FPGrowth(
            itemsCol="skills", minSupport=(min_support_count - 0.5) / total
        )
        itemsets = materialize(fp_growth.fit(baskets).freqItemsets)

    skill_support = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS skill", f"freq / {total} AS share"
    )
    itemset_skills = itemsets.where("size(items) > 1").withColumn(
        "skill", explode("items")
    )
    expected_support = "aggregate(sort_array(collect_list(share)), double(1), (product, x) -> product * x)"
    return (
        lookup_join(itemset_skills, skill_support, "skill")
        .groupBy("items", "freq")
        .agg(expr(expected_support).alias("by_chance"))
        .select(
            format_list(sort_array("items")).alias("skills"),
            size("items").alias("skill_count"),
            col("freq").alias("postings"),
            expr(f"freq / {total} / by_chance AS lift"),
        )
    )
