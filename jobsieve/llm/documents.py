"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    flatten,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from jobsieve.functions.binding import bind, evaluate_once
from jobsieve.llm.arrays import iter_text_chunks

ASCII_WHITESPACE = " \t\n\v\f\r"


def text_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses Spark's much faster ``lower``."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies a document across passes, even with null or duplicate ids."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_texts(
    function: Callable[..., pa.Array], sql_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply a function of Arrow arrays to a non-null text column, in chunks of about 1 MB.

    Invalid UTF-8 bytes are first replaced with U+FFFD.
    """

    @arrow_udf(sql_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch.field(0)):
                yield function(*batch[chunk].flatten())

    return apply_in_chunks(struct(make_valid_utf8(text), *extra_cols))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "_value")
    df = df.withColumn(temp_col, evaluate_once(struct_expr))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``results`` on ``key`` = ``document`` and add derived columns.

    ``build_columns`` derives them from the result struct, which is null for unmatched rows.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_finding")
    packed = results.select(
        col("document").alias(key_col),
        struct(*results.drop("document").columns).alias(result_col),
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def remove_ranges(items: Column, starts: Column, ends: Column) -> Column:
    """Remove sorted, disjoint, zero-based ``[start, end)`` ranges from an array."""

    def slice_gaps(array: Column) -> Column:
        gap_starts = array_prepend(ends, 0)
        gap_ends = array_append(starts, size(array))
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(array, start + 1, end - start),
        )

    return flatten(bind(items, slice_gaps))


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, based on a hash of their keys."""
    # Pre-filter so that many tasks do not each send a full top-N to the final task.
    candidates = df.where(draw(*keys) < 2 * max_rows / max(df.count(), 1))
    return candidates.orderBy(draw(*keys)).limit(max_rows)
