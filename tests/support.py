"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobsieve import schemas

INPUT_TABLES = [table for table in schemas.TABLES.values() if not table.derived]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.DECIMAL_TYPE: pa.decimal128(38, 10),
}


def parametrize_queries(*query_names):
    """Run a test once for each named query and dataset, with the ``result`` fixture."""
    return pytest.mark.parametrize("name", query_names)


def day(number):
    """Return the date for a day number, where day 1 is 2024-07-01."""
    return date(2024, 6, 30) + timedelta(days=number)


def make_timestamp(number, hours=0.0):
    return datetime(2024, 6, 30) + timedelta(days=number, hours=hours)


def posting(position_id, **fields):
    return {
        "position_id": position_id,
        "url": f"u/{position_id}",
        "date_registered": day(1),
    } | fields


def offer(url, fetched_at, **fields):
    return {
        "url": url,
        "fetched_at": fetched_at,
        "listing_url": f"l/{url}",
        "card_pos": 0,
    } | fields


def make_review_csv(*records, line_end="\n"):
    """A review sheet whose records are given as (value, position_id)."""
    lines = [
        "value,position_id",
        *(f"{value},{position_id}" + "," * 15 for value, position_id in records),
    ]
    return line_end.join(lines) + line_end


def make_arrow_table(table, rows):
    """Build an Arrow table from row dicts, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet, empty unless rows are provided."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = rows_by_table.get(table.name, [])
        pq.write_table(
            make_arrow_table(table, rows), f"{data_dir}/{table.name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_in_duckdb(data_dir, sql):
    """Run SQL on the input tables in ``data_dir`` and return the column names and row dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def evaluate_expression(spark, expression, inputs, sql_type="string"):
    """Evaluate an expression with each input as column ``x`` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=_nulls_first_key)


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists match, ignoring order but counting duplicates."""
    actual = _to_row_counter(actual)
    expected = _to_row_counter(expected)
    assert list(actual - expected)[:3] == list(expected - actual)[:3] == []


def _to_row_counter(rows):
    rows = rows if isinstance(rows, list) else rows.collect()
    rows = [row if isinstance(row, dict) else row.asDict() for row in rows]
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def _normalize_value(value):
    return float(f"{value:.10g}") if isinstance(value, float) else value


def _nulls_first_key(value):
    if isinstance(value, tuple):
        return tuple(map(_nulls_first_key, value))
    return (value is not None, value)
