"""Near-duplicate clustering using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. When split into
``radius + 2`` parts, two fingerprints within Hamming distance ``radius`` match on at least two
parts. Bucketing on every pair of parts therefore finds all candidates (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). Oversized buckets are split repeatedly on their
remaining bits by the same pigeonhole argument, so no matches are lost.

Within a task, fingerprints are transposed into bit planes: one machine word holds the same bit of
64 fingerprints. Bit-sliced counters then accumulate 64 distances at once, and a block is pruned
once all of its distances exceed the radius. Each task emits a spanning forest of its matches
instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)

from jobsieve.llm.arrays import changes, expand_ranges, list_array, iter_chunks
from jobsieve.llm.documents import row_key, unique_column_name, text_or_empty
from jobsieve.operators.graph import connected_components, union_pairs, with_component
from jobsieve.operators.skew import (
    ensure_min_parallelism,
    lookup_join,
    repartition_across_cores,
)
from jobsieve.sources.scratch import materialize

SEED = 42
_ALL_BITS = np.uint64(2**64 - 1)
_SHINGLE_BATCH_SIZE = 2**15
_BLOCK_BATCH_SIZE = 2**16
_PLANES_BETWEEN_CHECKS = 8


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates, returning only each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if all of its ids are null. Texts that are null
    or have no words get fingerprint 0 and are clustered like any other. ``bucket_size`` limits how
    many fingerprints are compared with each other at once and does not affect the result.

    Texts are never truncated. Duplicate rows are preserved, and empty input returns no rows.
    """
    clusters_df = _assign_components(
        docs, id_col, text_col, shingle_words, radius, bucket_size
    )
    return clusters_df.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 8192,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`cluster_near_duplicates` cluster."""
    clusters_df = _assign_components(
        docs, id_col, text_col, shingle_words, radius, bucket_size
    )
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    canonical_df = clusters_df.where("document = first").select(
        col("document").alias(key_col)
    )
    # Match the join key types, including nullability, so the window reuses the join's shuffle.
    return (
        docs.withColumn(
            key_col,
            row_key(id_col, text_col).cast(canonical_df.schema[key_col].dataType),
        )
        .join(canonical_df.hint("merge"), key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .where(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(fingerprints, pa.int64(), size=len(texts))

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Find near-duplicate edges ``(a, b)`` among distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius``.
    """
    masks = [
        first | second
        for first, second in combinations(_split_remaining_bits(0, radius + 2), 2)
    ]
    pending_df = _assign_buckets(fingerprints_df, lit(masks).cast("array<bigint>"))
    finalized_dfs = []
    while True:
        bucket_sizes_df = pending_df.groupBy("mask", "bucket").count()
        # A bucket with at most `radius` unmasked bits cannot be split, and is small anyway.
        needs_split = (col("count") > bucket_size) & (bit_count("mask") < 64 - radius)
        oversized_df = materialize(bucket_sizes_df.where(needs_split).drop("count"))
        if oversized_df.isEmpty():
            break
        finalized_dfs.append(
            lookup_join(pending_df, oversized_df, ["mask", "bucket"], "left_anti")
        )
        to_split_df = materialize(
            lookup_join(pending_df, oversized_df, ["mask", "bucket"], "left_semi")
        )
        pending_df = _assign_buckets(to_split_df, _refine_masks(col("mask"), radius))

    buckets_df = repartition_across_cores(
        reduce(DataFrame.unionByName, finalized_dfs, pending_df), "bucket", "mask"
    )
    return buckets_df.sortWithinPartitions("bucket", "mask").mapInArrow(
        partial(_link_buckets, radius=radius), "a bigint, b bigint"
    )


def union_close_fingerprints(
    values: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Union each fingerprint with the earlier ones in its bucket that are within ``radius`` bits.

    Returns the index of the first member of each fingerprint's union-find set.
    """
    planes = _to_bit_planes(values)
    parent = np.arange(len(values))
    query_positions = np.flatnonzero(parent > bucket_starts)
    first_blocks = bucket_starts[query_positions] // 64
    block_counts = (query_positions - 1) // 64 - first_blocks + 1
    for chunk in iter_chunks(block_counts, _BLOCK_BATCH_SIZE):
        query_idx = np.repeat(query_positions[chunk], block_counts[chunk])
        block_idx = expand_ranges(first_blocks[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(
            bucket_starts[query_idx] - 64 * block_idx
        ) & ~_lane_mask_from(query_idx - 64 * block_idx)
        query_idx, block_idx, lane_masks = _filter_lanes_by_radius(
            radius, planes, values, query_idx, block_idx, lane_masks
        )
        bits = np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        match_idx, lane_idx = np.nonzero(bits)
        parent = union_pairs(
            parent, query_idx[match_idx], 64 * block_idx[match_idx] + lane_idx
        )
    return parent


def _assign_components(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    radius: int,
    bucket_size: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical cluster key, ``first``."""
    fingerprints_df = materialize(
        ensure_min_parallelism(docs.select(id_col, text_col)).select(
            row_key(id_col, text_col).alias("document"),
            fingerprint(text_or_empty(text_col), shingle_words).alias("fingerprint"),
        )
    )
    edges_df = find_near_duplicate_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()),
        radius,
        bucket_size,
    )
    members_df = with_component(
        fingerprints_df, "fingerprint", connected_components(edges_df)
    )
    canonical_key = F.min(struct(isnull("document.id"), "document"))["document"]
    return lookup_join(
        members_df,
        members_df.groupBy("component").agg(canonical_key.alias("first")),
        "component",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _split_remaining_bits(used_mask: int, n_parts: int) -> list[int]:
    """Split the bits outside ``used_mask`` round-robin into ``n_parts`` signed 64-bit masks."""
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not bit & used_mask
    ]
    return [sum(free_bits[part::n_parts]) for part in range(n_parts)]


def _refine_masks(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each extending ``mask`` with one part of the remaining bits.

    Fingerprints within ``radius`` bits of each other must match on at least one of the parts.
    """

    @arrow_udf("array<bigint>")
    def refine_batch(masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(masks.to_numpy(), return_inverse=True)
        parts = np.array(
            [
                _split_remaining_bits(used_mask, radius + 1)
                for used_mask in unique_masks.tolist()
            ],
            np.int64,
        )
        refined_masks = (parts | unique_masks[:, None])[inverse]
        return list_array(
            refined_masks.ravel(), np.arange(len(masks) + 1) * (radius + 1)
        )

    return refine_batch(mask)


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn("bucket", expr("fingerprint & mask"))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for values, bucket_starts in _rebatch_by_bucket(batches):
        roots = values[
            union_close_fingerprints(values.view(np.uint64), bucket_starts, radius)
        ]
        yield pa.record_batch({"a": values, "b": roots}).filter(values != roots)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches on bucket boundaries, yielding fingerprints and bucket starts."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        values, masks = buffer = np.hstack(
            [buffer, [batch["fingerprint"], batch["mask"]]]
        )
        is_bucket_start = changes(masks) | changes(values & masks)
        starts = np.maximum.accumulate(
            np.where(is_bucket_start, np.arange(len(values)), 0)
        )
        yield values[: starts[-1]], starts[: starts[-1]]
        buffer = buffer[:, starts[-1] :]
    yield buffer[0], np.zeros_like(buffer[0])


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose 64-bit values into bit planes.

    Bit ``lane`` of ``planes[i, block]`` is bit ``i`` of ``values[64 * block + lane]``.
    """
    padded = np.pad(values, (0, -len(values) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < 64, _ALL_BITS << start.clip(0, 63).astype(np.uint64), np.uint64(0)
    )


def _filter_lanes_by_radius(
    radius: int,
    planes: np.ndarray,
    values: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep only the lanes of each block that are within ``radius`` bits of its query value."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = radius.bit_length()
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL_BITS * (bias >> digit & 1))
        for digit in range(counter_width)
    ]
    query_values = values[query_idx]
    for bit, plane in enumerate(planes):
        carry = plane[block_idx] ^ (query_values >> bit & 1) * _ALL_BITS
        for digit, sums in enumerate(counter):
            counter[digit], carry = sums ^ carry, sums & carry
        lane_masks = lane_masks & ~carry
        if (bit + 1) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            query_idx, query_values, block_idx, lane_masks = (
                query_idx[active],
                query_values[active],
                block_idx[active],
                lane_masks[active],
            )
            counter = [sums[active] for sums in counter]
    return query_idx, block_idx, lane_masks
