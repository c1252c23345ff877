import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from jobsieve.llm import line_dedup, queries
from jobsieve.llm.cuckoo import CuckooFilter
from jobsieve.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpora import (
    ASCII_WHITESPACE,
    ascii_lower,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(ASCII_WHITESPACE))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            raw_line
            for raw_line in lines
            if len(normalize(raw_line)) < 10
            or min(docs_by_line[normalize(raw_line)])[1] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def assert_matches_brute_force(actual, input_rows):
    assert Counter(
        (row.doc_id, row.n_lines, row.n_dropped, row.kept_text) for row in actual
    ) == Counter(brute_force_line_dedup(input_rows))


def test_edge_cases_match_brute_force(spark, many_tasks):
    rows = make_edge_case_documents() + [
        (900, "123456789\n1234567890\r\n"),
        (901, " 1234567890\n123456789 "),
    ]
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    assert_matches_brute_force(actual, rows)
    assert_columns_preserved(actual)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rows = make_edge_case_documents()
    LineIndex.of(documents(spark, rows[-40:])).save(f"{tmp_path}/index")
    index = LineIndex.load(spark, f"{tmp_path}/index").insert(
        documents(spark, rows[:-30])
    )
    assert_matches_brute_force(index.apply(documents(spark, rows)).collect(), rows)

    remaining_rows = [row for row in rows if row[0] is not None and row[0] > 150]
    pruned_index = index.delete(
        documents(spark, [*set(rows) - set(remaining_rows), (10**9, None)])
    )
    assert_matches_brute_force(
        pruned_index.apply(documents(spark, remaining_rows)).collect(), remaining_rows
    )
    filter_bytes = b"".join(row.table for row in pruned_index.filters.collect())
    num_repeated_lines = pruned_index.counts.where("holders >= 2").count()
    assert (
        np.count_nonzero(np.frombuffer(filter_bytes, np.uint16)) == num_repeated_lines
    )


def test_insert_writes_only_new_references_and_is_reversible(spark, tmp_path):
    boilerplate = "All rights reserved"
    existing_rows = [(5, f"{boilerplate}\nThe fifth document"), (None, boilerplate)]
    new_rows = [(2, f"The second document\n{boilerplate}\n{boilerplate}")]
    LineIndex.of(documents(spark, existing_rows)).save(f"{tmp_path}/index")
    stored_index = LineIndex.load(spark, f"{tmp_path}/index")
    updated_index = stored_index.insert(documents(spark, new_rows + existing_rows))
    assert set(updated_index.references.inputFiles()) > set(
        stored_index.references.inputFiles()
    )
    assert sorted(updated_index.counts.select("holders", "owner").collect()) == [
        (1, 2),
        (1, 5),
        (3, 2),
    ]
    reverted_index = updated_index.delete(documents(spark, new_rows))
    assert sorted(reverted_index.counts.collect()) == sorted(
        stored_index.counts.collect()
    )


def test_index_adds_shards_when_capacity_is_exceeded(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 2)
    rows = make_edge_case_documents()
    empty_index = LineIndex.of(documents(spark, []))
    updated_index = empty_index.insert(documents(spark, rows))
    assert updated_index.shards > empty_index.shards
    assert_matches_brute_force(
        updated_index.apply(documents(spark, rows)).collect(), rows
    )


def test_filters_prune_unique_lines_and_spread_hot_key_across_partitions(spark):
    docs_df = documents(
        spark, [(n, f"All rights reserved\nDocument number {n}") for n in range(3000)]
    )
    index = LineIndex.of(docs_df)
    candidates_df = index.suspects(index.layout.keyed_lines(docs_df))
    actual = candidates_df.select(
        "number", spark_partition_id().alias("task")
    ).collect()
    hot_key_counts = Counter(row.task for row in actual if row.number == 0)
    assert hot_key_counts.total() == 3000 and max(hot_key_counts.values()) < 1500
    assert len(actual) < 3005


def test_cuckoo_filter_removes_only_deleted_keys():
    retained_keys, deleted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 28_000)
    )
    cuckoo = CuckooFilter.of(retained_keys)
    assert cuckoo.insert(deleted_keys)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(deleted_keys)
    assert cuckoo.contains(retained_keys).all()
    assert cuckoo.contains(np.concatenate([deleted_keys, absent_keys])).mean() < 0.001
    with pytest.raises(KeyError):
        cuckoo.delete(absent_keys)
    assert not CuckooFilter.of(retained_keys[:4]).insert(absent_keys[:100])


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_line_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sorted(queries.repeated_lines(spark, sample_dir).collect()) == sorted(
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    )
