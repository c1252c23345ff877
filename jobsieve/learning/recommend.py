"""Recommend current postings whose skills are similar to those of a highly scored posting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size, struct

from jobsieve.analytics.skills import with_skills
from jobsieve.functions.text import jaccard
from jobsieve.learning.blocking import (
    select_best_matches,
    minhash_bands,
    with_both_sides,
)
from jobsieve.operators.layers import flag_current
from jobsieve.operators.skew import lookup_join, salted_join
from jobsieve.sources.scratch import materialize

MIN_LIKED_SCORE = 4
SIMILARITY_THRESHOLD = 0.5
# Sets up to this size are matched by enumerating subsets, of which at most 638 are large enough.
MAX_SHORT_LIST_SIZE = 10
# Each extra hash per band doubles the number of bands; this cap keeps it below 700.
MAX_HASHES_PER_BAND = 7


def similar_to_liked(positions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Find the most similar liked posting for each current, unscored posting with skills.

    ``liked_id`` and ``similarity`` are null if no liked posting has a Jaccard similarity of at
    least 0.5. The search runs on distinct skill sets. It is exact between sets of up to ten skills;
    pairs with a larger set have a false negative rate of at most 0.5%.
    """
    scored = flag_current(positions).join(assessments, "position_id", "left")
    eligible = scored.where(
        f"value >= {MIN_LIKED_SCORE} OR (value IS NULL AND is_current)"
    )
    postings = materialize(
        with_skills(eligible).selectExpr(
            "position_id",
            "value IS NOT NULL AS liked",
            "transform(skills, skill -> xxhash64(skill)) AS tokens",
        )
    )
    skill_sets = materialize(
        postings.groupBy("liked", "tokens").agg(F.min("position_id").alias("id"))
    )

    matches = _match_by_subsets(
        skill_sets.where(f"size(tokens) <= {MAX_SHORT_LIST_SIZE}")
    )
    if not skill_sets.where(f"size(tokens) > {MAX_SHORT_LIST_SIZE}").isEmpty():
        matches = matches.unionByName(_match_by_minhash_bands(skill_sets))
    best_matches = select_best_matches(matches).where(
        col("similarity") >= SIMILARITY_THRESHOLD
    )
    match_lookup = (
        skill_sets.hint("merge")
        .join(best_matches, "id")
        .select("tokens", "match_id", "similarity")
    )
    recommendations = lookup_join(postings.where("NOT liked"), match_lookup, "tokens")
    return recommendations.selectExpr(
        "position_id", "match_id AS liked_id", "similarity"
    )


def _match_by_subsets(skill_sets: DataFrame) -> DataFrame:
    """Match unscored skill sets to liked ones by joining on shared subsets.

    For a given overlap, the smallest liked set has the highest similarity. Only that set is kept
    for each subset, so an unscored set has at most one candidate per subset.
    """
    subset_key_sql = " ^ ".join(
        f"if(getbit(mask, {n}) = 1, tokens[{n}], 0)" for n in range(MAX_SHORT_LIST_SIZE)
    )
    subsets = (
        skill_sets.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(tokens)) - 1)) AS mask"
        )
        .where(f"bit_count(mask) >= {SIMILARITY_THRESHOLD} * size(tokens)")
        .selectExpr(
            "id", "liked", "size(tokens) AS size", "mask", f"{subset_key_sql} AS subset"
        )
    )
    liked = subsets.where("liked")
    smallest_liked = liked.groupBy("subset").agg(
        F.min(struct("size", "id")).alias("other")
    )
    # Force a sort-merge join: Spark estimates exploded rows to be no larger than their source, and
    # would broadcast them.
    pairs = lookup_join(
        subsets.where("NOT liked"), smallest_liked.hint("merge"), "subset", "inner"
    )
    similarity_sql = (
        "bit_count(mask) / (size + other.size - bit_count(mask)) AS similarity"
    )
    return pairs.selectExpr("id", "other.id AS match_id", similarity_sql)


def _match_by_minhash_bands(skill_sets: DataFrame) -> DataFrame:
    """Score pairs that share a MinHash band and include a set larger than ``MAX_SHORT_LIST_SIZE``.

    Each extra hash makes chance collisions about five times rarer, so the number of hashes per band
    grows with the number of liked sets.
    """
    eligible_sets = skill_sets.where(
        f"size(tokens) > {SIMILARITY_THRESHOLD * MAX_SHORT_LIST_SIZE}"
    )
    hashes_per_band = min(
        1 + math.ceil(math.log(eligible_sets.where("liked").count() + 2, 5)),
        MAX_HASHES_PER_BAND,
    )
    band = explode(
        minhash_bands("tokens", SIMILARITY_THRESHOLD, hashes_per_band)
    ).alias("block")
    blocks = materialize(
        eligible_sets.select("id", "liked", size("tokens").alias("size"), band)
    )
    liked = blocks.where("liked").selectExpr(
        "block", "id AS match_id", "size AS other_size"
    )
    pairs = (
        salted_join(blocks.where("NOT liked"), liked, "block", spread_by="id")
        .where(f"greatest(size, other_size) > {MAX_SHORT_LIST_SIZE}")
        .where(
            f"least(size, other_size) >= {SIMILARITY_THRESHOLD} * greatest(size, other_size)"
        )
        .select("id", "match_id")
        .distinct()
    )
    token_pairs = with_both_sides(pairs, eligible_sets, "tokens")
    return token_pairs.select(
        "id", "match_id", jaccard("own", "other").alias("similarity")
    )
