"""Compare Spark queries with their DuckDB reference SQL on sample and edge-case data."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobsieve.llm import queries
from tests.llm.corpora import to_arrow_documents, make_edge_case_documents

QUERY_SQL_PAIRS = {
    "exact_copies": (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
    "benchmark_overlap": (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    "repeated_lines": (queries.repeated_lines, queries.REPEATED_LINES_SQL),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    rows = make_edge_case_documents()
    passages = [text[:150] for _, text in rows if text and 150 < len(text) < 1000][:3]
    texts = [*passages, passages[0], "ONE", "one, two", "--", None]
    benchmark = pa.table({"item_id": [10, 9, None, 10, 2, 3, 4, 5], "text": texts})
    pq.write_table(to_arrow_documents(rows), data_dir / "documents.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", QUERY_SQL_PAIRS.values(), ids=QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(request, spark, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected.fetchall())
