"""Suffix sorting by bucket-pointer refinement, for one partition of a corpus.

The method is that of Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction", 2007, stopped at the depth that deduplication needs.
"""

from __future__ import annotations

import numpy as np

from jobsieve.llm.arrays import changes, expand_ranges, iter_chunks

Q_GRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 2**15


def encode_qgrams(text: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Encode the eight bytes starting at each position as an integer, zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), f"{byte_order}u8", padded, strides=(1,))


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a text, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by leading q-gram, and each has a pointer to its bucket. If the
    suffixes in every bucket share an ``offset``-byte prefix, sorting a bucket by the pointers
    ``offset`` bytes ahead doubles the sorted prefix length. Pointers are updated in place, so
    later buckets in a pass reuse earlier refinements.
    """
    qgrams = encode_qgrams(text, ">").astype(np.uint64)
    suffixes = np.argsort(qgrams).astype(np.int32)
    pointers = np.zeros(len(text) + depth, np.int32)
    starts, sizes = _split_buckets(
        pointers, suffixes, np.arange(len(text)), qgrams[suffixes]
    )

    offset = Q_GRAM_BYTES
    while offset < depth and len(starts):
        tied_buckets = []
        for chunk in iter_chunks(sizes, _SUFFIX_BATCH_SIZE):
            indices = expand_ranges(starts[chunk], sizes[chunk])
            chunk_suffixes = suffixes[indices]
            keys = (
                np.repeat(starts[chunk] << 32, sizes[chunk])
                | pointers[chunk_suffixes + offset]
            )
            order = np.argsort(keys)
            suffixes[indices] = chunk_suffixes = chunk_suffixes[order]
            tied_buckets.append(
                _split_buckets(pointers, chunk_suffixes, indices, keys[order])
            )
        starts, sizes = map(np.concatenate, zip(*tied_buckets))
        offset *= 2
    return suffixes


def group_equal_windows(
    text: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows that start at ``positions`` and group the equal ones.

    Returns the sort order, as indices into ``positions``, and the group offsets within it.
    """
    index_by_position = np.full(len(text), -1, np.int32)
    index_by_position[positions] = np.arange(len(positions))
    order = index_by_position[sort_suffixes(text, width)]
    order = order[order >= 0]

    qgrams = encode_qgrams(text)
    starts = positions[order]
    duplicate_indices = np.arange(1, len(order))
    for offset in (*range(0, width - 8, 8), width - 8):
        matches_previous = (
            qgrams[starts[duplicate_indices] + offset]
            == qgrams[starts[duplicate_indices - 1] + offset]
        )
        duplicate_indices = duplicate_indices[matches_previous]
    return order, np.delete(np.arange(len(order) + 1), duplicate_indices)


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Create a bucket per run of equal keys; return the starts and sizes of those with ties."""
    run_starts = np.flatnonzero(changes(keys))
    starts = indices[run_starts]
    sizes = np.diff(run_starts, append=len(keys))
    # Pointers are 1-based so that the end of the text sorts before every bucket.
    pointers[suffixes] = np.repeat((starts + 1).astype(np.int32), sizes)
    return starts[sizes > 1], sizes[sizes > 1]
