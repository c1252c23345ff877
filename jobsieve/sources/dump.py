"""Read tables from a plain-text PostgreSQL dump, to migrate an existing database into a store."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    raise_error,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from jobsieve import schemas
from jobsieve.schemas import Table
from jobsieve.sources.scratch import materialize

# Maps table names in the dump to their table definitions.
DUMPED_TABLES = {
    "positions": schemas.POSITIONS,
    "positions_test": schemas.CANDIDATES,
    "company_asses": schemas.COMPANIES,
    "param_translate": schemas.TRANSLATION_RULES,
    "param_filter": schemas.FILTER_RULES,
    "assessed_ids": schemas.ASSESSMENTS,
    "my_sendouts": schemas.APPLICATIONS,
}

# COPY text format: null marker, end-of-data marker and escape sequences (except the backslash).
NULL_FIELD, END_OF_BLOCK = r"\N", r"\."
ESCAPES = {r"\b": "\b", r"\f": "\f", r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\v": "\v"}

MAX_BLOCKS = 50_000
_COPY_HEADER_PATTERN = r"^COPY (.+) \((.*)\) FROM stdin;$"
_LINE_POSITION_COLUMNS = ("file", "split", "number")


def read_dump(
    spark: SparkSession, path: str, tables: Mapping[str, Table] = DUMPED_TABLES
) -> dict[Table, DataFrame]:
    """Return a typed DataFrame for each of ``tables`` that has a COPY block in the dump.

    The dump is a single file, or a folder of files treated as concatenated in name order. It is
    read in parallel; only each block's header and terminator are collected to the driver. An
    unterminated block, a row with the wrong field count or an unparseable value raises an error.
    """
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS number",
            "value",
        )
    )
    dfs_by_table: dict[Table, DataFrame] = {}
    for header, terminator in _find_copy_blocks(lines_df):
        table_name, columns = re.match(
            _COPY_HEADER_PATTERN, header.value.replace('"', "")
        ).groups()
        if table := tables.get(table_name.removeprefix("public.")):
            block_df = _parse_rows(
                _filter_lines_between(lines_df, header, terminator),
                columns.split(","),
                table,
            )
            dfs_by_table[table] = (
                dfs_by_table[table].union(block_df)
                if table in dfs_by_table
                else block_df
            )
    return dfs_by_table


def _find_copy_blocks(lines_df: DataFrame) -> Iterator[tuple[Row, Row]]:
    is_marker = col("value").rlike(_COPY_HEADER_PATTERN) | (
        col("value") == END_OF_BLOCK
    )
    markers = (
        lines_df.where(is_marker)
        .orderBy(*_LINE_POSITION_COLUMNS)
        .take(2 * MAX_BLOCKS + 1)
    )
    if len(markers) > 2 * MAX_BLOCKS:
        raise ValueError(f"The dump has more than {MAX_BLOCKS} blocks.")
    header = None
    for marker in markers:
        if marker.value != END_OF_BLOCK:
            header = header or marker
        elif header:
            yield header, marker
            header = None
    if header:
        raise ValueError(f"The dump ends within the block {header.value!r}.")


def _filter_lines_between(lines_df: DataFrame, start: Row, end: Row) -> DataFrame:
    lower_bound, upper_bound = (
        struct(*(lit(marker[c]).alias(c) for c in _LINE_POSITION_COLUMNS))
        for marker in (start, end)
    )
    in_file_range = col("file").between(start.file, end.file)
    return lines_df.where(
        in_file_range
        & (struct(*_LINE_POSITION_COLUMNS) > lower_bound)
        & (struct(*_LINE_POSITION_COLUMNS) < upper_bound)
    )


def _parse_rows(lines_df: DataFrame, columns: list[str], table: Table) -> DataFrame:
    column_indexes = {name.strip(): index for index, name in enumerate(columns)}
    fields = split("value", "\t")
    error_message = concat(
        lit(f"A row of {table.name} lacks or has extra fields: "), "value"
    )
    validated_fields = when(size(fields) == len(columns), fields).otherwise(
        raise_error(error_message)
    )
    values = {
        name: _unescape_field(col("fields")[index])
        for name, index in column_indexes.items()
    }
    return lines_df.select(validated_fields.alias("fields")).select(
        *(
            values.get(name, lit(None)).cast(sql_type).alias(name)
            for name, sql_type in table.types.items()
        )
    )


def _unescape_field(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return reduce(
            lambda acc, escape: replace(acc, *map(lit, escape)),
            ESCAPES.items(),
            segment,
        )

    decoded = array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")
    return when(~field.contains("\\"), field).when(field != NULL_FIELD, decoded)
