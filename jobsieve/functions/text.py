"""Normalization, tokenization and similarity functions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    size,
    trim,
    try_divide,
)

from jobsieve.functions.binding import ColumnOrName, bind


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by lowercasing and trimming it."""
    return trim(lower(name))


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def join_sections(separator: str, *sections: Column) -> Column:
    """Concatenate sections, treating nulls as empty strings so their separators are preserved."""
    return concat_ws(separator, *map(or_blank, sections))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]++"), 0)
    return bind(tokens, "runs -> transform(runs, run -> lower(run))")


def hash_shingles(tokens: ColumnOrName, shingle_size: int) -> Column:
    """Return a 64-bit hash of each distinct shingle of ``shingle_size`` consecutive tokens."""
    shingle = ", ".join(f"tokens[at + {offset}]" for offset in range(shingle_size))
    return bind(
        tokens,
        f"""tokens -> if(
            size(tokens) >= {shingle_size},
            array_distinct(transform(sequence(0, size(tokens) - {shingle_size}), at -> xxhash64({shingle}))),
            array())""",
    )


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    return bind(
        size(array_intersect(left, right)),
        lambda overlap: try_divide(overlap, size(left) + size(right) - overlap),
    )
