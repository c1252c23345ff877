"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text; this keeps them near the CPU cache size.
TEXT_CHUNK_BYTES = 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_range_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the range index of each element, given the sizes of consecutive ranges."""
    return np.repeat(np.arange(len(sizes)), sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_chunks(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``chunk_size`` by at most one item's size."""
    starts = np.flatnonzero(
        changes(sizes_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``TEXT_CHUNK_BYTES`` each, without splitting any text."""
    return iter_chunks(pc.binary_length(texts).to_numpy(), TEXT_CHUNK_BYTES)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of the texts."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def to_flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null Arrow strings."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the items between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def deduplicate_sequences(
    items: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items and offsets of the distinct sequences, and each input's index into them."""
    encoded = binary_array(items, offsets).dictionary_encode()
    data, byte_offsets = to_flat_bytes(encoded.dictionary)
    return (
        data.view(items.dtype),
        byte_offsets // items.itemsize,
        encoded.indices.to_numpy(),
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_array(items, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
