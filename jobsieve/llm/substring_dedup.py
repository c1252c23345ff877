"""Exact substring deduplication across documents, using partitioned suffix arrays.

A *window* is the ``width`` bytes at some position of a document. Its *anchor* (minimizer) is the
smallest hash among its q-grams, so equal windows have equal anchors. Adjacent windows usually share
an anchor and can be shuffled together as a *fragment*. Documents are partitioned into *blocks* and
anchors into *shards*, both of bounded size, which then exchange packed records in four stages:

1. Each block lists its anchors.
2. Each shard reports which anchors occur more than once. Only their windows can be duplicates.
3. Each block deduplicates the fragments with those anchors and sends them to the shards.
4. Each shard sorts the suffixes of its fragments by bucket-pointer refinement, which groups equal
   windows, and reports to the blocks which windows also occur in an earlier document.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes. To limit skew,
the windows of a hot (crowded) anchor are partitioned individually by a hash of all their bytes, so
no substring, however common, sends more than one record per block to a shard. Texts are shuffled
once, compressed, and Spark reuses that shuffle for all three stages that read them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from jobsieve.llm.arrays import (
    binary_array,
    changes,
    deduplicate_sequences,
    expand_ranges,
    to_flat_bytes,
    list_array,
    sizes_to_offsets,
    sizes_to_range_ids,
    iter_chunks,
    struct_array,
    find_true_runs,
)
from jobsieve.llm.documents import text_or_empty
from jobsieve.llm.suffix_array import encode_qgrams, group_equal_windows
from jobsieve.operators.graph import splitmix64
from jobsieve.operators.skew import lookup_join
from jobsieve.sources.scratch import materialize

_MESSAGE_SCHEMA = "to int, origin int, relayed boolean, records binary"
_RESULT_SCHEMA = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

_UNIQUE, _SHARED, _CROWDED = range(3)
# The windows at ``start`` are removed if those at ``source`` are, or always if _UNCONDITIONAL.
_MATCH_DTYPE = np.dtype([("start", "i4"), ("source", "i4"), ("windows", "i4")])
_UNCONDITIONAL = -1
# An anchor is encoded as 28 bits of its hash and 4 bits for the logarithm of its count.
_COUNT_BITS = 4

_FRAGMENT_WINDOWS = 32
_WINDOW_BATCH_SIZE = 2**15
_FRAGMENT_BATCH_SIZE = 2**18


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 50,
    block_bytes: int = 4 * 2**20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every ``width``-byte substring that also occurs in a document with a smaller id.

    Returns only the id, the UTF-8 length ``n_bytes``, the maximal ``removed`` byte ranges as
    ``[start, end)``, and the ``kept`` bytes, which may start or end within a character. Ids are
    integers. Matches are computed on the original input and never cross document boundaries. Null,
    empty and short texts have nothing removed. Rows with the same id, or with null ids, are not
    deduplicated against each other.

    A task needs memory of about 40 times ``block_bytes``, or 40 times its longest text. An
    anchor with more than ``crowd`` fragments is split. Neither setting affects the result.

    Texts are never truncated. Duplicate rows are preserved, and empty input returns no rows.
    """
    if width < 8:
        raise ValueError("Passages must be at least 8 bytes wide.")
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    assigned, block_count = _assign_blocks(texts, block_bytes)
    blocks = assigned.mapInArrow(_compress_texts, assigned.schema).groupBy("block")
    stages = _DedupStages(width, shards=2 * block_count, crowd=crowd)

    def apply_per_shard(stage: Callable, messages: DataFrame) -> DataFrame:
        return messages.groupBy("to").applyInArrow(
            lambda group: stage(group), _MESSAGE_SCHEMA
        )

    def apply_per_block(stage: Callable, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("to"))
        return cogrouped.applyInArrow(lambda rows, group: stage(rows, group), schema)

    anchors = blocks.applyInArrow(
        lambda rows: stages.list_anchors(rows), _MESSAGE_SCHEMA
    )
    fragments = apply_per_block(
        stages.send_fragments,
        apply_per_shard(stages.count_anchors, anchors),
        _MESSAGE_SCHEMA,
    )
    result = apply_per_block(
        stages.remove, apply_per_shard(stages.find_repeats, fragments), _RESULT_SCHEMA
    )
    return result.withColumnRenamed("id", id_col)


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a ``block`` column added, and the number of blocks.

    Identical texts share a block so that their fragments are sent only once. They are salted
    across blocks if they would fill more than a quarter of one.
    """
    texts = texts.withColumn("text_hash", xxhash64("text"))
    group_sizes = materialize(
        texts.groupBy("text_hash").agg(F.sum(F.length("text")).alias("size"))
    )
    total_bytes = group_sizes.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_count = max(math.ceil(total_bytes / block_bytes), shuffle_partitions)

    salt_count = ceil(col("size") / max(total_bytes / block_count / 4, 1))
    hot_keys = materialize(
        group_sizes.select("text_hash", salt_count.alias("lanes"))
        .where("lanes > 1")
        .hint("rebalance")
    )
    salt = pmod(xxhash64("id"), col("lanes"))
    block = pmod(xxhash64("text_hash", salt), lit(block_count)).cast("int")
    return (
        lookup_join(texts, hot_keys, "text_hash").select(
            block.alias("block"), "id", "text"
        ),
        block_count,
    )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = pa.array(
            [compress(text.as_py()) for text in batch["text"]], pa.binary()
        )
        yield pa.record_batch(
            {"block": batch["block"], "id": batch["id"], "text": compressed}
        )


class _DocumentBlock:
    """Documents concatenated in id order, so offsets are deterministic across task attempts."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        texts = list(
            map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
        )
        self.number = rows["block"][0].as_py()
        self.ids = rows["id"]
        self.ranks = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = sizes_to_offsets([len(text) for text in texts])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


@dataclass(frozen=True)
class _DedupStages:
    """The per-block and per-shard stages of substring deduplication."""

    width: int
    shards: int
    crowd: int

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        anchors, counts = np.unique(self._fragments(block)[2], return_counts=True)
        log_counts = np.minimum(np.ceil(np.log2(counts)), 2**_COUNT_BITS - 1).astype(
            np.uint32
        )
        records = anchors.astype(np.uint32) << _COUNT_BITS | log_counts
        return _pack_messages(records, self._shard_of(anchors), block.number)

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        records, origins = _unpack_messages(messages, np.dtype(np.uint32))
        _, anchor_ids = np.unique(records >> _COUNT_BITS, return_inverse=True)
        counts = np.bincount(anchor_ids, 2.0 ** (records % 2**_COUNT_BITS))[anchor_ids]
        kinds = np.select(
            [counts == 1, counts <= self.crowd], [_UNIQUE, _SHARED], _CROWDED
        )
        return _pack_messages(
            kinds.astype(np.uint8), origins, messages["to"][0].as_py()
        )

    def send_fragments(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        starts, window_counts, anchors = self._fragments(block)
        # Anchors are range-partitioned, so the responses align with the sorted distinct anchors.
        anchor_kinds, _ = _unpack_messages(messages, np.dtype(np.uint8))
        kinds = anchor_kinds[np.unique(anchors, return_inverse=True)[1]]
        split_counts = np.choose(kinds, [0, 1, window_counts])

        qgrams = encode_qgrams(block.text)
        outgoing = [
            _pack_messages(
                np.empty(0, _MATCH_DTYPE), np.empty(0, np.int32), block.number
            )
        ]
        for chunk in iter_chunks(split_counts, _FRAGMENT_BATCH_SIZE):
            fragment_ids = chunk.start + sizes_to_range_ids(split_counts[chunk])
            split_starts, shard_keys = (
                expand_ranges(starts[chunk], split_counts[chunk]),
                anchors[fragment_ids],
            )
            is_hot = kinds[fragment_ids] == _CROWDED
            shard_keys[is_hot] = splitmix64(
                _hash_substrings(
                    lambda offset: qgrams[split_starts[is_hot] + offset], self.width
                )
            )
            outgoing += self._send_once(
                block,
                split_starts,
                np.where(is_hot, 1, window_counts[fragment_ids]),
                shard_keys,
            )
        return pa.concat_tables(outgoing)

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        shard = messages["to"][0].as_py()
        relayed = messages["relayed"].to_numpy()
        fragments, origins = _unpack_messages(
            messages.filter(~relayed), self._fragment_type
        )
        window_counts = fragments["content"][:, 0].astype(np.int64)
        is_duplicate = self._first_holders(fragments) < np.repeat(
            fragments["rank"], window_counts
        )

        fragment_ids = sizes_to_range_ids(window_counts)[is_duplicate]
        positions = expand_ranges(fragments["start"], window_counts)[is_duplicate]
        run_starts = np.flatnonzero(
            changes(fragment_ids) | changes(positions - np.arange(len(positions)))
        )
        matches = _build_matches(
            positions[run_starts],
            _UNCONDITIONAL,
            np.diff(run_starts, append=len(positions)),
        )
        match_messages = _pack_messages(
            matches, origins[fragment_ids[run_starts]], shard
        )
        return pa.concat_tables(
            [
                match_messages,
                _pack_messages(
                    *_unpack_messages(messages.filter(relayed), _MATCH_DTYPE), shard
                ),
            ]
        )

    def remove(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        matches, _ = _unpack_messages(messages, _MATCH_DTYPE)
        is_unconditional = matches["source"] == _UNCONDITIONAL
        is_duplicate = _range_mask(
            matches["start"][is_unconditional],
            matches["windows"][is_unconditional],
            len(block.text),
        )
        conditional_matches = matches[~is_unconditional]
        sources = expand_ranges(
            conditional_matches["source"], conditional_matches["windows"]
        )
        is_duplicate[
            expand_ranges(conditional_matches["start"], conditional_matches["windows"])
        ] = is_duplicate[sources]

        # Pad each document by one position so that ranges in adjacent documents do not merge.
        starts, ends = find_true_runs(is_duplicate)
        padded_offsets = block.offsets + np.arange(len(block.offsets))
        is_removed = _range_mask(
            starts + block.document_at(starts),
            ends - starts + self.width - 1,
            padded_offsets[-1],
        )
        starts, ends = find_true_runs(is_removed)
        run_offsets = np.searchsorted(starts, padded_offsets)
        doc_starts = padded_offsets[sizes_to_range_ids(np.diff(run_offsets))]
        kept_offsets = block.offsets - sizes_to_offsets(ends - starts)[run_offsets]
        return pa.table(
            {
                "id": block.ids,
                "n_bytes": np.diff(block.offsets),
                "removed": list_array(
                    struct_array(start=starts - doc_starts, end=ends - doc_starts),
                    run_offsets,
                ),
                "kept": binary_array(
                    block.text[~np.delete(is_removed, padded_offsets[1:] - 1)],
                    kept_offsets,
                ),
            }
        )

    @property
    def _fragment_type(self) -> np.dtype:
        """The fragment record dtype. ``content`` holds the window count, bytes and zero padding."""
        content = ("content", "u1", (self.width + _FRAGMENT_WINDOWS,))
        return np.dtype([("start", "i4"), content, ("rank", ">i8")])

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shards >> 32).astype(np.int32)

    def _fragments(
        self, block: _DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each fragment in a block."""
        window_ends = np.maximum(block.offsets[1:] - self.width + 1, block.offsets[:-1])
        is_boundary = np.zeros(len(block.text) + 1, bool)
        is_boundary[block.offsets] = is_boundary[window_ends] = True
        starts, anchors = _anchor_runs(block.text, is_boundary, self.width)
        ends = np.minimum(
            np.append(starts, len(block.text))[1:],
            window_ends[block.document_at(starts)],
        )

        fragment_counts = -((starts - ends).clip(max=0) // _FRAGMENT_WINDOWS)
        run_ids = sizes_to_range_ids(fragment_counts)
        starts = starts[run_ids] + _FRAGMENT_WINDOWS * expand_ranges(
            np.zeros_like(fragment_counts), fragment_counts
        )
        return (
            starts,
            np.minimum(ends[run_ids] - starts, _FRAGMENT_WINDOWS),
            splitmix64(anchors)[run_ids],
        )

    def _send_once(
        self,
        block: _DocumentBlock,
        starts: np.ndarray,
        window_counts: np.ndarray,
        shard_keys: np.ndarray,
    ) -> list[pa.Table]:
        """Send the first occurrence of each fragment and relay block-local matches for the rest."""
        fragments = np.zeros(len(starts), self._fragment_type)
        fragments["start"] = starts
        fragments["rank"] = ranks = block.ranks[block.document_at(starts)]
        max_length = self.width + _FRAGMENT_WINDOWS - 1
        lookahead = np.lib.stride_tricks.sliding_window_view(
            np.pad(block.text, (0, max_length)), max_length
        )
        length_masks = np.tri(
            _FRAGMENT_WINDOWS + 1, max_length, self.width - 2, np.uint8
        )
        content = np.column_stack(
            [
                window_counts.astype(np.uint8),
                lookahead[starts] * length_masks[window_counts],
            ]
        )
        fragments["content"] = content

        unique_indices, inverse = _distinct_rows(content)
        first_indices = unique_indices[inverse]
        sources = np.where(
            ranks[first_indices] < ranks, _UNCONDITIONAL, starts[first_indices]
        )
        local_matches = _build_matches(starts, sources, window_counts)[
            sources != starts
        ]
        return [
            _pack_messages(
                fragments[unique_indices],
                self._shard_of(shard_keys[unique_indices]),
                block.number,
            ),
            _pack_messages(
                local_matches,
                np.full(len(local_matches), block.number),
                block.number,
                relayed=True,
            ),
        ]

    def _first_holders(self, fragments: np.ndarray) -> np.ndarray:
        """For each window of each fragment, return the minimum rank of a document containing it."""
        unique_indices, inverse = _distinct_rows(fragments["content"])
        ranks = np.full(len(unique_indices), np.iinfo(np.int64).max)
        np.minimum.at(ranks, inverse, fragments["rank"].astype(np.int64))

        content = fragments["content"][unique_indices]
        window_counts = content[:, 0].astype(np.int64)
        sizes = window_counts + self.width - 1
        text = content[:, 1:][np.arange(content.shape[1] - 1) < sizes[:, None]]
        order, group_offsets = group_equal_windows(
            text, expand_ranges(sizes_to_offsets(sizes)[:-1], window_counts), self.width
        )
        min_ranks = np.repeat(ranks, window_counts)
        min_ranks[order] = np.repeat(
            np.minimum.reduceat(min_ranks[order], group_offsets[:-1]),
            np.diff(group_offsets),
        )
        return min_ranks[
            expand_ranges(
                sizes_to_offsets(window_counts)[inverse], window_counts[inverse]
            )
        ]


def _hash_substrings(
    get_qgrams: Callable[[int], np.ndarray], length: int
) -> np.ndarray:
    """Hash equal-length substrings, given a function returning their eight bytes at an offset."""
    hashes = np.uint64(length)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = ((hashes ^ hashes >> 29) + get_qgrams(offset)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return hashes


def _anchor_runs(
    text: np.ndarray, is_boundary: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows at an anchor change or a boundary."""
    q = max(2 * width // 5, 8)
    qgrams_per_window = width - q + 1
    window_count = len(text) - width + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    previous_anchor = None
    for batch_start in range(0, window_count, _WINDOW_BATCH_SIZE):
        qgrams = encode_qgrams(
            text[batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1]
        ).copy()
        min_hashes = _hash_substrings(
            lambda offset: qgrams[offset : offset + len(qgrams) - q + 1], q
        )
        span = 1
        while span < qgrams_per_window:
            step = min(span, qgrams_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        is_run_start = changes(min_hashes)
        is_run_start[0], previous_anchor = (
            min_hashes[0] != previous_anchor,
            min_hashes[-1],
        )
        run_starts = np.flatnonzero(
            is_run_start | is_boundary[batch_start : batch_start + len(min_hashes)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(min_hashes[run_starts])
    return np.concatenate(starts), np.concatenate(anchors)


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse indices."""
    *_, inverse = deduplicate_sequences(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    return np.flatnonzero(changes(np.maximum.accumulate(inverse))), inverse


def _range_mask(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask covering the ranges. No two may have the same start or the same end."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + sizes] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _build_matches(
    starts: np.ndarray, sources: np.ndarray | int, window_counts: np.ndarray
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["source"], matches["windows"] = (
        starts,
        sources,
        window_counts,
    )
    return matches


def _pack_messages(
    records: np.ndarray, destinations: np.ndarray, origin: int, relayed: bool = False
) -> pa.Table:
    """Pack records into one row per destination, preserving their order within each row."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(changes(destinations[order]))
    return pa.table(
        {
            "to": destinations[order[group_starts]].astype(np.int32),
            "origin": np.full(len(group_starts), origin, np.int32),
            "relayed": np.full(len(group_starts), relayed),
            "records": binary_array(
                records.take(order), np.append(group_starts, len(records))
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records, sorted by origin, and the origin of each."""
    messages = messages.sort_by("origin")
    data, offsets = to_flat_bytes(messages["records"])
    counts = np.diff(offsets) // record_type.itemsize
    return data.view(record_type), np.repeat(messages["origin"].to_numpy(), counts)
