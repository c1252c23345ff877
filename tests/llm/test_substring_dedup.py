import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobsieve.llm import queries
from jobsieve.llm.substring_dedup import remove_duplicate_substrings
from jobsieve.llm.suffix_array import sort_suffixes
from tests.llm.corpora import documents, make_edge_case_documents, read_stored_rows


def brute_force_substring_dedup(rows, width):
    ranked_docs = [
        (math.inf if row_id is None else row_id, row_id, (text or "").encode())
        for row_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, doc_id, text in sorted(ranked_docs, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window.setdefault(text[start : start + width], rank) < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    "width, tuning",
    [(50, {}), (50, {"block_bytes": 20_000, "crowd": 3}), (9, {"crowd": 50})],
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(
    spark, many_tasks, width, tuning
):
    rows = make_edge_case_documents()
    actual = remove_duplicate_substrings(
        documents(spark, rows), width=width, **tuning
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force_substring_dedup(rows, width))


def test_match_requires_full_window_within_one_document(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text),
        (4, text[:49]),
        (5, text[:50] + "!"),
    ]
    actual = (
        remove_duplicate_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.removed for row in actual] == [[], [], [(30, 80)], [], [(0, 50)]]


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"b" * 9, b"\1"]), max_size=80).map(b"".join)
)
def test_sorts_suffixes_to_requested_depth(text):
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), depth=20)
    prefixes = [text[start : start + 20] for start in suffix_array]
    assert (sorted(suffix_array), prefixes) == (
        list(range(len(text))),
        sorted(prefixes),
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert remove_duplicate_substrings(documents(spark, [(1, None)])).collect() == [
        (1, 0, [], b"")
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_substring_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    assert sorted(
        queries.remove_repeated_passages(spark, sample_dir).collect()
    ) == sorted(
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, kept_bytes in expected
    )
