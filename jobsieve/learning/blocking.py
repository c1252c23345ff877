"""Blocking for similarity search without an all-pairs comparison.

Potentially similar items share a block. Each member is first compared only with the smallest id in
its block, so a block of a million near duplicates takes a million comparisons. Only members that
remain unmatched are compared with the rest of the block. Blocks are never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, min_by, struct

from jobsieve.operators.skew import lookup_join, salted_join
from jobsieve.sources.scratch import materialize

# A block is oversized if it has more unmatched members than this, scaled by `split_cost`.
CROWDED = 16
# Probability that MinHash LSH misses a pair whose similarity is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 0.005

# Adds a `similarity` column to (id, match_id) pairs.
CompareFn = Callable[[DataFrame], DataFrame]
# Reassigns block members to sub-blocks that keep similar items together.
SplitFn = Callable[[DataFrame], DataFrame]


def find_earlier_matches(
    blocks: DataFrame,
    compare_fn: CompareFn,
    threshold: float,
    split_fns: Sequence[SplitFn] = (),
    worth_comparing: str = "true",
    traits: DataFrame | None = None,
    split_cost: str = "1",
) -> DataFrame:
    """Return a ``match_id`` for each ``id`` that shares a ``block`` with a similar, smaller id.

    Regardless of input size, the result is the best match from the first pass that finds one.
    Oversized blocks are subdivided by each of ``split_fns`` in turn before pairwise comparison.

    ``worth_comparing`` is a cheap SQL predicate on a member's columns and the ``other`` struct;
    pairs that fail it are never shuffled. ``traits`` supplies extra columns for the predicate,
    keyed by ``id`` and joined only to multi-member blocks. ``split_cost`` is a per-member SQL
    multiplier for the block size at which splitting becomes worthwhile.
    """
    matches = None

    def accumulate_matches(pairs: DataFrame) -> DataFrame:
        scored_pairs = compare_fn(
            pairs.where("match_id < id").select("id", "match_id").distinct()
        )
        new_matches = materialize(
            select_best_matches(scored_pairs).where(col("similarity") >= threshold)
        )
        return new_matches if matches is None else matches.union(new_matches)

    def filter_unmatched(df: DataFrame) -> DataFrame:
        return df if matches is None else df.join(matches, "id", "left_anti")

    for split_fn in (*split_fns, None):
        members = _get_block_members(blocks, traits)
        later_members = members.where("id > first")
        candidates = members.select(
            "block", col("id").alias("match_id"), struct("*").alias("other")
        )
        representatives = candidates.where("match_id = other.first").hint("merge")
        representative_pairs = lookup_join(
            filter_unmatched(later_members), representatives, "block", "inner"
        )
        matches = accumulate_matches(representative_pairs.where(worth_comparing))

        unmatched = materialize(filter_unmatched(later_members))
        is_oversized = expr(f"count(*) > {CROWDED} * avg({split_cost})") & lit(
            split_fn is not None
        )
        flagged_blocks = unmatched.groupBy("block").agg(is_oversized.alias("crowded"))
        oversized_blocks = materialize(flagged_blocks.where("crowded"))
        to_compare = lookup_join(unmatched, oversized_blocks, "block", "left_anti")
        matches = accumulate_matches(
            salted_join(to_compare, candidates, "block", spread_by="id").where(
                worth_comparing
            )
        )
        if oversized_blocks.isEmpty():
            break
        blocks = materialize(
            split_fn(
                lookup_join(members, oversized_blocks, "block", "left_semi").drop(
                    "first"
                )
            )
        )
    return matches


def find_spanning_matches(
    blocks: DataFrame, compare_fn: CompareFn, threshold: float
) -> DataFrame:
    """Return enough matches to form the same connected components as all within-block matches.

    Two members that both match their block's smallest id are already connected and are not compared.
    """

    def match_pairs(pairs: DataFrame) -> DataFrame:
        ordered_pairs = pairs.selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS match_id"
        )
        scored_pairs = compare_fn(ordered_pairs.where("match_id < id").distinct())
        similarities = scored_pairs.select("id", "match_id", "similarity")
        return materialize(similarities).where(col("similarity") >= threshold)

    members = _get_block_members(blocks).where("id > first")
    representative_matches = match_pairs(members.selectExpr("id", "first AS other"))
    matched = representative_matches.selectExpr("id", "match_id AS first")
    unmatched = members.join(matched, ["id", "first"], "left_anti").selectExpr(
        "block", "id AS other"
    )
    return representative_matches.union(
        match_pairs(salted_join(members, unmatched, "block", spread_by="id"))
    )


def select_best_matches(pairs: DataFrame) -> DataFrame:
    """Keep the highest-``similarity`` pair per ``id``, breaking ties by smallest ``match_id``."""
    best_match = min_by("match_id", struct(-col("similarity"), "match_id"))
    return pairs.groupBy("id").agg(
        best_match.alias("match_id"), F.max("similarity").alias("similarity")
    )


def with_both_sides(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both items of each pair and add it as ``own`` and ``other``."""
    # Force a sort-merge join: these columns compress so well that Spark would underestimate their
    # size and broadcast them.
    left = items.selectExpr("id", f"{column} AS own").hint("merge")
    right = items.selectExpr("id AS match_id", f"{column} AS other").hint("merge")
    return lookup_join(
        lookup_join(pairs, left, "id", "inner"), right, "match_id", "inner"
    )


def minhash_bands(tokens_col: str, threshold: float, hashes_per_band: int) -> Column:
    """Return enough MinHash band keys of a non-empty set to meet ``MAX_FALSE_NEGATIVE_RATE``."""
    band_miss_rate = max(1 - threshold**hashes_per_band, MAX_FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, band_miss_rate))
    # Multiplying by an odd number permutes the 64-bit hashes.
    shape = (num_bands, hashes_per_band)
    multipliers = np.random.default_rng(0).integers(2**64, size=shape, dtype="u8") | 1

    @arrow_udf("array<bigint>")
    def compute_band_keys(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy().view("u8")
        offsets = token_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((num_bands, len(token_sets)), "u8")
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key[:] = key * multiplier + np.minimum.reduceat(
                    hashes * multiplier, starts
                )
        key_offsets = np.arange(0, keys.size + 1, num_bands, dtype="i4")
        return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view("i8"))

    return compute_band_keys(tokens_col)


def _get_block_members(blocks: DataFrame, traits: DataFrame | None = None) -> DataFrame:
    """Return members of multi-member blocks with the block's ``first`` id and their ``traits``."""
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("members"), F.min("id").alias("first")
    )
    shared_blocks = block_stats.where("members > 1").drop("members").hint("merge")
    members = lookup_join(blocks, shared_blocks, "block", "inner")
    return materialize(
        members if traits is None else members.join(traits.hint("merge"), "id")
    )
