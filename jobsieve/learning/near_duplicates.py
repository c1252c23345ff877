"""Detect near-duplicate postings by comparing the three-word shingles of their descriptions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from jobsieve.functions.text import jaccard, hash_shingles, words
from jobsieve.learning.blocking import (
    find_earlier_matches,
    minhash_bands,
    with_both_sides,
)
from jobsieve.learning.sketches import similarity_prefilter_sql, with_sketch
from jobsieve.operators.skew import ensure_min_parallelism, lookup_join
from jobsieve.sources.scratch import materialize

SHINGLE_SIZE = 3
SIMILARITY_THRESHOLD = 0.8
HASHES_PER_BAND = 7
# Oversized blocks are split on up to this many of their members' rarest shingles.
NUM_RAREST_SHINGLES = 4
# Sketches are compared in place, while every row of a split is written and shuffled several times.
# The block size limit is therefore scaled by this factor for each row a split emits per member.
SPLIT_ROW_COST = 20


def find_near_duplicates(
    positions: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match postings to earlier ones with a shingle Jaccard similarity of at least ``threshold``.

    Postings with identical shingles are deduplicated first and matched to the earliest copy.
    MinHash LSH then generates candidate pairs, and every reported similarity is computed on the
    full texts. Boilerplate puts unrelated texts in the same band, producing a number of pairs
    quadratic in the table size, so sketches prune them before any text is shuffled. Blocks that are
    still too large are split on their rarest shingles. Neither step adds false negatives.
    """
    tokens = sort_array(hash_shingles(words("description"), SHINGLE_SIZE))
    shingled = ensure_min_parallelism(positions).select(
        col("position_id").alias("id"), tokens.alias("tokens")
    )
    digest = struct(xxhash64("tokens"), F.hash("tokens"))
    texts = materialize(shingled.withColumn("digest", digest)).where("size(tokens) > 0")

    digest_groups = texts.groupBy("digest").agg(
        F.min("id").alias("match_id"), count("*").alias("n")
    )
    exact_duplicates = lookup_join(
        texts, digest_groups.where("n > 1"), "digest", "inner"
    ).where("id > match_id")
    exact_duplicates = materialize(
        exact_duplicates.select("id", "match_id", lit(1.0).alias("similarity"))
    )
    deduplicated = texts.join(exact_duplicates, "id", "left_anti")

    def score_pairs(pairs: DataFrame) -> DataFrame:
        token_pairs = with_both_sides(pairs, texts, "tokens")
        return token_pairs.withColumn("similarity", jaccard("own", "other"))

    band_keys = minhash_bands("tokens", threshold, HASHES_PER_BAND)
    signatures = with_sketch(
        deduplicated.withColumns({"keys": band_keys, "size": size("tokens")}), "tokens"
    )
    signatures = materialize(signatures.drop("tokens", "digest"))
    bands = signatures.selectExpr(
        "id", "explode(keys) AS block", "size", "0 AS skipped"
    )
    # Two distinct sets that meet the threshold share at least this many shingles.
    split_depth = min(
        math.ceil(threshold / max(1 - threshold, 1e-9) - 1e-9), NUM_RAREST_SHINGLES
    )
    split_fns = [_PrefixFilterSplitter(texts, threshold)] * split_depth
    max_overlap_sql = "least(size - skipped, other.size - other.skipped)"
    overlap_filter = f"(1 + {threshold}BD) * {max_overlap_sql} >= {threshold}BD * (size + other.size)"
    near_duplicates = find_earlier_matches(
        bands,
        score_pairs,
        threshold,
        split_fns,
        worth_comparing=f"match_id < id AND {similarity_prefilter_sql(threshold)} AND {overlap_filter}",
        traits=signatures.select("id", "outline", "sketch"),
        split_cost=f"{SPLIT_ROW_COST}L * ({_remaining_skips_sql(threshold)} + 1)",
    )
    return exact_duplicates.unionByName(near_duplicates).withColumnRenamed(
        "id", "position_id"
    )


@dataclass
class _PrefixFilterSplitter:
    """Assign each member to one sub-block per shingle that could be its next overlap with a match.

    Implements the prefix and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection", 2008. Shingles are processed rarest first. ``skipped``
    counts those passed over as not shared, and is bounded by the threshold. The bound is tighter
    for the smaller text of a pair, so a block in which every member exceeds it has no matches.
    """

    texts: DataFrame
    threshold: float
    _ordered: DataFrame | None = None
    _taken: int = 0

    def __call__(self, members: DataFrame) -> DataFrame:
        if self._ordered is None:
            self._ordered = materialize(
                _sort_shingles_by_frequency(self.texts.join(members, "id", "left_semi"))
            )
            members = self._ordered.selectExpr(
                "id", "0L block", "size(tokens) size", "0 skipped"
            )
        self._taken += 1
        threshold_sql = f"{self.threshold}BD"
        remaining_skips = _remaining_skips_sql(self.threshold)
        prefix_tokens = expr(
            f"slice(tokens, {self._taken} + skipped, {remaining_skips} + 1)"
        )
        sub_blocks = (
            members.join(self._ordered.hint("merge"), "id")
            .select("*", posexplode(prefix_tokens).alias("step", "token"))
            .selectExpr(
                "id",
                "xxhash64(block, token) AS block",
                "size",
                "skipped + step AS skipped",
            )
        )
        can_be_smaller_side = (
            f"(1 + {threshold_sql}) * skipped <= (1 - {threshold_sql}) * size"
        )
        candidate_blocks = (
            sub_blocks.where(can_be_smaller_side)
            .select("block")
            .distinct()
            .hint("merge")
        )
        return lookup_join(sub_blocks, candidate_blocks, "block", "left_semi")


def _remaining_skips_sql(threshold: float) -> str:
    """Return SQL for how many more shingles a member can skip and still meet the threshold."""
    return f"int(size - ceil({threshold}BD * size)) - skipped"


def _sort_shingles_by_frequency(texts: DataFrame) -> DataFrame:
    shingles = texts.select("id", explode("tokens").alias("token"))
    with_counts = lookup_join(
        shingles, shingles.groupBy("token").count().hint("merge"), "token"
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    return with_counts.groupBy("id").agg(sorted_tokens.alias("tokens"))
