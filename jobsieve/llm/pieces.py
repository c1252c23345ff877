"""SentencePiece encoding with subword sampling, and lossless decoding.

All possible segmentations of a text form a lattice. Forward filtering sums the weights of all paths
to each position, and backward sampling then draws one path with probability proportional to its
weight (Kudo, "Subword regularization", 2018). The random value at each position is a hash of the
row key and that position, so results are deterministic across partitions, batches and retries.

No piece can span two characters that are never adjacent in any piece, so the lattice splits at
those positions into independent *segments*, roughly words. Segments are deduplicated and filtered
together in a vectorized pass. Runs of thousands of characters with no natural split point get a
forced piece boundary at fixed intervals.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from jobsieve.llm.arrays import (
    TEXT_CHUNK_BYTES,
    binary_array,
    to_code_points,
    deduplicate_sequences,
    to_flat_bytes,
    list_array,
    sizes_to_offsets,
    iter_chunks,
    struct_array,
)
from jobsieve.llm.documents import map_texts, text_or_empty, with_struct_fields
from jobsieve.operators.graph import splitmix64
from jobsieve.operators.skew import ensure_min_parallelism

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_PAIR_HASH_BITS = 20
_MAX_SEGMENT_LENGTH = 2048
_ENCODED_SCHEMA = "piece_ids array<int>, n_pieces bigint, lossless boolean"
# Placeholder id for an out-of-vocabulary character, later expanded to its UTF-8 byte ids.
_BYTE_FALLBACK_ID = -1


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary stored as a trie, where edge ``n`` points to node ``n + 1``."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    edges: pd.Index
    piece_at: np.ndarray
    neighbours: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

        Unigram scores are already log-probabilities. BPE models only provide merge ranks, so their
        log-probabilities are estimated with Zipf's law. The model's Unicode normalisation is
        skipped because it is not reversible.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in pieces])
        if np.array_equal(scores, np.rint(scores)):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        return cls.of(pieces, scores, byte_ids, prefix)

    @classmethod
    def of(
        cls,
        pieces: dict[int, str],
        scores: np.ndarray,
        byte_ids: list[int],
        prefix: str = " ",
    ) -> Vocabulary:
        """Build a vocabulary from an id-to-piece mapping, log-probabilities and byte ids."""
        surfaces = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        vocab_size = max(surfaces) + 1
        # The extra last entry holds the log-probability of a byte-fallback character.
        log_probabilities = np.full(vocab_size + 1, min(scores) - 10.0)
        log_probabilities[list(pieces)] = scores

        edges, terminal_nodes = {}, []
        for piece in pieces.values():
            node = 0
            for character in piece:
                node = edges.setdefault(_edge_key(node, ord(character)), len(edges) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(edges) + 1, _BYTE_FALLBACK_ID, np.int32)
        piece_at[terminal_nodes] = list(pieces)

        pairs = [
            pair for piece in pieces.values() for pair in pairwise(map(ord, piece))
        ]
        neighbours = np.zeros(2**_PAIR_HASH_BITS, bool)
        neighbours[_pair_hash(*np.array(pairs, np.uint32).reshape(-1, 2).T)] = True
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(vocab_size + 1)]
            ),
            log_probabilities=log_probabilities,
            byte_ids=np.array(byte_ids, np.int32),
            edges=pd.Index(list(edges)),
            piece_at=piece_at,
            neighbours=neighbours,
            prefix=prefix,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, adding sampled ``piece_ids``, ``n_pieces`` and ``lossless`` columns.

    ``lossless`` is true if the ids decode back to the original text.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples
    uniformly and a large value picks the most likely one. The same key (including null), text and
    seed always give the same pieces, so use a different ``seed`` for each epoch. Null or empty
    texts produce no pieces.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless
    they share a name with an output column.
    """
    encode_batch = partial(_encode_and_verify, vocabulary, alpha)
    row_seed = xxhash64(lit(seed).cast("long"), key_col)
    return with_struct_fields(
        ensure_min_parallelism(docs),
        map_texts(encode_batch, _ENCODED_SCHEMA, text_or_empty(text_col), row_seed),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "piece_ids",
    into: str = "text",
) -> DataFrame:
    """Decode each row's piece ids and write the text to column ``into``.

    A null array decodes to an empty string. Null, unknown and control ids are skipped. Invalid
    UTF-8, which :func:`encode` never produces, is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return decode_pieces(
            vocabulary,
            ids,
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )

    return df.withColumn(into, make_valid_utf8(decode_batch(ids_col).cast("string")))


def sample_pieces(
    vocabulary: Vocabulary, texts: list[str], seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text and return the flat piece ids and per-text offsets."""
    code_points, offsets = to_code_points(
        [text and vocabulary.prefix + text for text in texts]
    )
    bounds = _find_segment_bounds(vocabulary, code_points, offsets)
    text_keys = splitmix64(seeds).view(np.int64) - offsets[:-1]
    segment_keys = np.repeat(text_keys, np.diff(np.searchsorted(bounds, offsets)))
    log_weights = alpha * vocabulary.log_probabilities

    sampled_ids = np.zeros(len(code_points), np.int32)
    is_piece_end = np.zeros(len(code_points), bool)
    for chunk in iter_chunks(np.diff(bounds), 2 * TEXT_CHUNK_BYTES):
        chunk_bounds = bounds[chunk.start : chunk.stop + 1]
        deduped_code_points, deduped_bounds, segment_ids = deduplicate_sequences(
            code_points, chunk_bounds
        )
        lattice = _build_lattice(vocabulary, deduped_code_points, deduped_bounds)
        length_cdf = _filter_forward(lattice, log_weights, deduped_bounds)
        lattice_pos = deduped_bounds[segment_ids + 1] - 1
        for ends, ids in _sample_backward(
            lattice, length_cdf, lattice_pos, chunk_bounds, segment_keys[chunk]
        ):
            sampled_ids[ends], is_piece_end[ends] = ids, True

    positions = np.flatnonzero(is_piece_end)
    return _apply_byte_fallback(
        vocabulary,
        sampled_ids[positions],
        code_points[positions],
        np.searchsorted(positions, offsets),
    )


def decode_pieces(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode the ids between each pair of consecutive offsets into a byte string."""
    empty_id = len(vocabulary.surfaces) - 1
    valid_ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
    data, byte_offsets = to_flat_bytes(vocabulary.surfaces.take(valid_ids))
    texts = binary_array(data, byte_offsets[offsets])
    without_prefix = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), without_prefix, texts)


def _encode_and_verify(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    ids, offsets = sample_pieces(vocabulary, texts.to_pylist(), seeds.to_numpy(), alpha)
    lossless = pc.equal(
        decode_pieces(vocabulary, ids, offsets), texts.cast(pa.binary())
    )
    return struct_array(
        piece_ids=list_array(ids, offsets), n_pieces=np.diff(offsets), lossless=lossless
    )


def _edge_key(node, code_point):
    return node << 21 | code_point


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x01000193) + right) * np.uint32(0x9E3779B1) >> (
        32 - _PAIR_HASH_BITS
    )


def _find_segment_bounds(
    vocabulary: Vocabulary, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.neighbours.take(
        _pair_hash(code_points[:-1], code_points[1:])
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    for segment in np.flatnonzero(np.diff(bounds) > _MAX_SEGMENT_LENGTH):
        is_boundary[bounds[segment] : bounds[segment + 1] : _MAX_SEGMENT_LENGTH] = True
    return np.flatnonzero(is_boundary)


def _build_lattice(
    vocabulary: Vocabulary, code_points: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Build the segmentation lattice.

    Row ``n`` holds the id of the piece of length ``n + 1`` ending at each position, or -1 if none.
    """
    has_next = np.ones(len(code_points), bool)
    has_next[bounds[1:] - 1] = False
    positions = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), np.int64)
    rows = []
    while len(positions) or not rows:
        nodes = (
            vocabulary.edges.get_indexer(_edge_key(nodes, code_points[positions])) + 1
        )
        rows.append(np.full(len(code_points), _BYTE_FALLBACK_ID, np.int32))
        rows[-1][positions] = vocabulary.piece_at[nodes]
        active = np.flatnonzero((nodes > 0) & has_next[positions])
        positions = positions[active] + 1
        nodes = nodes[active]
    return np.stack(rows)


def _filter_forward(
    lattice: np.ndarray, log_weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the cumulative distribution of piece lengths at each position.

    Entry ``[i, n]`` is the probability that the piece ending at ``i`` has length at most ``n + 1``.
    """
    max_length, n_positions = lattice.shape
    length_cdf = np.ones((n_positions, max_length), np.float32)
    log_totals = np.zeros(n_positions)
    lengths = np.arange(1, max_length + 1)[:, None]
    positions, ends, step = bounds[:-1], bounds[1:], 0
    while len(positions):
        step += 1
        piece_ids = lattice[:step].take(positions, axis=1)
        path_scores = log_totals.take(positions - lengths[:step])
        path_scores[step - 1 :] = 0
        path_scores += log_weights.take(piece_ids)
        path_scores[1:][piece_ids[1:] < 0] = -np.inf
        max_scores = path_scores.max(axis=0)
        mass = np.exp((path_scores - max_scores).astype(np.float32))
        for previous_row, current_row in pairwise(mass):
            current_row += previous_row
        log_totals[positions] = max_scores + np.log(mass[-1])
        length_cdf[positions, :step] = (mass / mass[-1]).T
        active = positions + 1 < ends
        positions = positions[active] + 1
        ends = ends[active]
    return length_cdf


def _sample_backward(
    lattice: np.ndarray,
    length_cdf: np.ndarray,
    lattice_pos: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample all segments backward from their final lattice positions, ``lattice_pos``.

    Each step yields the end position and id of one piece for every unfinished segment.
    """
    starts, text_pos = bounds[:-1], bounds[1:] - 1
    while len(text_pos):
        draws = (splitmix64(keys + text_pos) >> 40).astype(np.float32) / np.float32(
            2**24
        )
        length_idx = (length_cdf.take(lattice_pos, axis=0) > draws[:, None]).argmax(
            axis=1
        )
        yield text_pos, lattice[length_idx, lattice_pos]
        text_pos = text_pos - length_idx - 1
        lattice_pos = lattice_pos - length_idx - 1
        active = np.flatnonzero(text_pos >= starts)
        starts = starts[active]
        text_pos = text_pos[active]
        lattice_pos = lattice_pos[active]
        keys = keys[active]


def _apply_byte_fallback(
    vocabulary: Vocabulary,
    ids: np.ndarray,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each placeholder id to its character's UTF-8 byte ids and adjust the offsets."""
    is_fallback = ids == _BYTE_FALLBACK_ID
    sizes = np.ones(len(ids), np.int64)
    sizes[is_fallback] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_fallback], side="right"
    )
    utf8_bytes = code_points[is_fallback].tobytes().decode("utf-32-le").encode()
    ids = np.repeat(ids, sizes)
    ids[ids == _BYTE_FALLBACK_ID] = vocabulary.byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return ids, sizes_to_offsets(sizes)[offsets]
