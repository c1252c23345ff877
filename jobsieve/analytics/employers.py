"""Employer reports: name matching, alias clustering and scorecards for rated companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    levenshtein,
    lit,
    min_by,
    struct,
    xxhash64,
)

from jobsieve.operators.companies import count_postings_by_employer, with_name_key
from jobsieve.operators.graph import connected_components, with_component
from jobsieve.operators.layers import flag_current
from jobsieve.operators.skew import lookup_join, repartition_across_cores
from jobsieve.sources.scratch import materialize

HIGH_VOLUME_SHARE = 0.005


def find_name_conflicts(
    companies: DataFrame, positions: DataFrame, offers: DataFrame
) -> DataFrame:
    """Find companies that share a name key and count the postings affected by the ambiguity."""
    keyed = with_name_key(companies)
    duplicate_keys = (
        keyed.groupBy("name_key")
        .agg(count("*").alias("namesakes"))
        .where("namesakes > 1")
    )

    def group_by_duplicate_key(df: DataFrame) -> GroupedData:
        return lookup_join(
            with_name_key(df), duplicate_keys, "name_key", "left_semi"
        ).groupBy("name_key")

    stored = group_by_duplicate_key(positions).agg(count("*").alias("stored_postings"))
    incoming = group_by_duplicate_key(offers).agg(
        count_distinct("url").alias("incoming_urls")
    )
    usage = (
        duplicate_keys.join(stored, "name_key", "left")
        .join(incoming, "name_key", "left")
        .fillna(0)
    )
    conflicts = lookup_join(keyed, usage, "name_key", "inner")
    return conflicts.select("company_id", "company_name", *usage.columns)


def build_company_scorecard(
    companies: DataFrame,
    positions: DataFrame,
    assessments: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Join each company's rating to the posting, score and application metrics for its name key."""
    applied = applications.select("position_id", lit(True).alias("applied")).distinct()
    metrics = (
        with_name_key(flag_current(positions))
        .join(assessments, "position_id", "left")
        .join(applied, "position_id", "left")
        .groupBy("name_key")
        .agg(
            count("*").alias("postings"),
            count_if("is_current").alias("live_postings"),
            count("value").alias("scored_postings"),
            count("applied").alias("applied_postings"),
            avg("value").alias("mean_value"),
        )
    )
    metric_cols = metrics.columns[1:]
    scorecards = lookup_join(with_name_key(companies), metrics, "name_key")
    return scorecards.select("company_id", "score", *metric_cols).fillna(
        0, metric_cols[:-1]
    )


def find_high_volume_employers(
    offers: DataFrame, min_share: float = HIGH_VOLUME_SHARE
) -> DataFrame:
    """Return employers with at least ``min_share`` of all sightings that have an employer name.

    Counts are exact: each task shuffles one partial count per name, so a sketch would save little.
    """
    counts = count_postings_by_employer(offers).withColumnRenamed(
        "postings", "sightings"
    )
    return counts.where(
        col("sightings") / counts.agg(F.sum("sightings")).scalar() >= min_share
    )


def suggest_company_matches(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched employer name to the nearest company within edit distance 2.

    Uses symmetric deletion: two names are within two edits only if deleting up to two characters
    from each yields a common variant, so joining on these variants misses no match. Companies with
    the same variant and deletion positions are equally close via that variant, so only the smallest
    id is kept. Join fan-out per variant is therefore bounded by name length, not by the number of
    similar companies.
    """
    company_keys = with_name_key(companies).where("name_key <> ''")
    company_keys = company_keys.groupBy("name_key").agg(
        F.min("company_id").alias("company_id")
    )
    unmatched = materialize(
        count_postings_by_employer(positions).join(
            company_keys, "name_key", "left_anti"
        )
    )
    unmatched = unmatched.withColumn("handle", xxhash64("name_key"))

    variant_index = (
        _hash_deletion_variants(company_keys)
        .repartition("remainder")
        .groupBy("remainder", "one", "two")
        .agg(F.min("company_id").alias("company_id"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    variant_matches = _hash_deletion_variants(unmatched).join(
        variant_index.hint("merge"), "remainder"
    )
    candidates = variant_matches.select("handle", "company_id").distinct()
    named_candidates = lookup_join(
        candidates,
        company_keys.selectExpr("company_id", "name_key AS company"),
        "company_id",
        "inner",
    )
    return (
        named_candidates.join(unmatched, "handle")
        .withColumn("distance", levenshtein("name_key", "company"))
        .where("distance <= 2")
        .groupBy("name_key", "postings")
        .agg(F.min(struct("distance", "company_id")).alias("nearest"))
        .select("name_key", "nearest.company_id", "nearest.distance", "postings")
    )


def cluster_employer_aliases(positions: DataFrame) -> DataFrame:
    """Transitively cluster names within edit distance 1, using the most frequent as canonical.

    Names that share a pattern with a single wildcard, either replacing a character or inserted
    between two, are all within one edit. Linking each to one representative yields the same
    connected components as linking every pair.
    """
    names = materialize(
        with_name_key(positions)
        .groupBy("name_key")
        .agg(count("*").alias("postings"), F.min("position_id").alias("a"))
        .where("name_key <> ''")
    )
    patterns = (
        repartition_across_cores(names)
        .withColumn("kept", expr("explode(sequence(0, length(name_key)))"))
        .withColumn("skipped", expr("explode(array(0, 1))"))
        .selectExpr(
            "a",
            "left(name_key, kept) head",
            "substr(name_key, kept + skipped + 1) tail",
        )
    )
    # Window partition size is bounded by the alphabet size. The hash only speeds up the sort.
    pattern_window = Window.partitionBy(xxhash64("head", "tail"), "head", "tail")
    edges = patterns.withColumn("b", F.min("a").over(pattern_window))

    labeled = with_component(names, "a", connected_components(edges))
    clusters = labeled.groupBy("component").agg(
        min_by("name_key", struct(-col("postings"), "name_key")).alias("main_key"),
        count("*").alias("group_keys"),
    )
    aliases = lookup_join(labeled, clusters, "component", "inner")
    return aliases.select("name_key", "postings", "main_key", "group_keys")


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each name's variants with positions ``one`` and ``two`` deleted (0 means no deletion)."""
    variant_hash = """xxhash64(concat(
        left(name_key, one - 1), substr(name_key, one + 1, two - one - 1), substr(name_key, two + 1)
    ))"""
    return (
        repartition_across_cores(names)
        .withColumn("two", expr("explode(sequence(0, length(name_key)))"))
        .withColumn("one", expr("explode(sequence(0, greatest(two - 1, 0)))"))
        .withColumn("remainder", expr(variant_hash))
    )
