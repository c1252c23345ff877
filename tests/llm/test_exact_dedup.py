from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, count, countDistinct, expr, lit, pmod, xxhash64

from jobsieve.llm import queries
from jobsieve.llm.exact_dedup import build_directory, mark_exact_duplicates
from tests.llm.corpora import (
    ASCII_WHITESPACE,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        dedup_key = "".join(char for char in text or "" if char not in ASCII_WHITESPACE)
        groups[dedup_key].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (member[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, member in enumerate(sorted(group))
    )


def colliding(key):
    return xxhash64(pmod(xxhash64(key), lit(40)))


@pytest.mark.parametrize("hash_of", [xxhash64, colliding])
def test_edge_cases_match_brute_force_for_any_hash_function(spark, many_tasks, hash_of):
    rows = make_edge_case_documents()
    docs = documents(spark, rows).withColumn("kept", lit("replaced"))
    marked_rows = mark_exact_duplicates(docs, hash_of=hash_of, bucket_keys=3).collect()
    actual = Counter(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in marked_rows
    )
    assert actual == brute_force_dedup(rows)
    assert_columns_preserved(marked_rows)


def test_only_overfull_buckets_split_and_duplicates_use_overflow_pages(spark):
    hashes = spark.range(3000).select(
        xxhash64(expr("if(id % 3 = 0, 0, id)")).alias("hash")
    )
    directory = build_directory(hashes, bucket_keys=16)
    bucketed = hashes.join(
        directory.slots, directory.slot_of(col("hash")) == col("slot")
    )
    buckets = bucketed.groupBy("bucket", "local_depth", "pages")
    buckets = buckets.agg(
        countDistinct("hash").alias("keys"), count("*").alias("n")
    ).collect()
    assert directory.slots.count() == 2**directory.depth
    assert len({bucket.local_depth for bucket in buckets}) > 1
    assert all(
        bucket["keys"] <= 16 and bucket.n <= 32 * bucket.pages for bucket in buckets
    )
    assert sum(bucket.pages > 1 for bucket in buckets) == 1


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(queries.exact_copies(spark, sample_dir).collect()) == sorted(expected)
