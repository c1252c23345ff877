"""Bitmap sketches for pruning dissimilar pairs without comparing the full sets.

Implements the bitmap filter of Sandes, Teodoro and Melo, 2020. Each element flips one bit, so
shared elements cancel out and the Hamming distance between two sketches is a lower bound on the
size of their sets' symmetric difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

BITS_PER_ELEMENT = 4


def with_sketch(df: DataFrame, tokens_col: str) -> DataFrame:
    """Add the ``sketch`` of a set of 64-bit hashes, and ``outline``, its XOR fold into one word.

    Sketch length grows with set size and is a power of two, so it can be folded to a shorter one.
    """

    @arrow_udf("array<bigint>")
    def compute_sketch(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy()
        sizes = np.diff(token_sets.offsets.to_numpy())
        widths = 1 << np.ceil(
            np.log2(np.maximum(sizes / 64 * BITS_PER_ELEMENT, 1))
        ).astype("i8")
        offsets = np.concatenate([[0], np.cumsum(widths)])
        bit_indices = np.repeat(64 * offsets[:-1], sizes) + (
            hashes & np.repeat(64 * widths - 1, sizes)
        )
        bitmaps = np.zeros(offsets[-1], "i8")
        np.bitwise_xor.at(bitmaps, bit_indices >> 6, 1 << (bit_indices & 63))
        return pa.ListArray.from_arrays(offsets.astype("i4"), bitmaps)

    folded_sketch = expr("aggregate(sketch, 0L, (folded, word) -> folded ^ word)")
    return df.withColumn("sketch", compute_sketch(tokens_col)).withColumn(
        "outline", folded_sketch
    )


def similarity_prefilter_sql(threshold: float) -> str:
    """Return a SQL prefilter for a Jaccard threshold, with few false positives and no false negatives.

    It reads ``size``, ``outline`` and ``sketch`` from the row and from its ``other`` struct.
    """
    max_distance = f"{(1 - threshold) / (1 + threshold) + 1e-9}D * (size + other.size)"
    min_width = "least(size(sketch), size(other.sketch))"
    folded_xor = " ^ ".join(
        f"{side}[at] ^ nvl(get({side}, at + {min_width}), 0)"
        for side in ("sketch", "other.sketch")
    )
    hamming_distance = f"aggregate(sequence(0, {min_width} - 1), 0, (bits, at) -> bits + bit_count({folded_xor}))"
    needs_multiple_folds = (
        f"greatest(size(sketch), size(other.sketch)) > 2 * {min_width}"
    )
    return f"""bit_count(outline ^ other.outline) <= {max_distance}
        AND ({needs_multiple_folds} OR {hamming_distance} <= {max_distance})"""
