import hashlib
import re
from collections import Counter, defaultdict

import pytest

from jobsieve.llm import queries
from jobsieve.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_decontaminate(rows, items):
    """Yield each row's id, word count, matched word count, matched item ids and unmatched words."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for start, length in (
            (i, n) for n in lengths for i in range(len(words) - n + 1)
        ):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
        clean_words = tuple(
            word for i, word in enumerate(words) if i not in hit_positions
        )
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids))
        ), clean_words


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("budget", [MAX_BROADCAST_BYTES, 5_000])
def test_edge_cases_match_brute_force_for_any_broadcast_budget(
    spark, many_tasks, budget
):
    rows = make_edge_case_documents()
    long_docs = [tokenize(text) for _, text in rows if len(tokenize(text)) > 30]
    items = [(8 + i, ", ".join(words[3:18])) for i, words in enumerate(long_docs[:4])]
    items += [
        items[0],
        (100, items[1][1]),
        (2, "ONE"),
        (3, " ".join(long_docs[9][-4:])),
    ]
    items += [(4, None), (5, "--"), (None, " ".join(long_docs[12][:10]))]
    docs = documents(spark, rows)
    actual = mark_contamination(
        docs, benchmark(spark, items), broadcast_bytes=budget
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tokenize(row.clean_text),
        )
        for row in actual
    ) == Counter(brute_force_decontaminate(rows, items))
    assert all(row.contaminated == (row.n_hit > 0) for row in actual)
    assert_columns_preserved(actual)


def test_merges_adjacent_hits_and_ignores_only_ascii_case(spark):
    docs = documents(spark, [(1, "- x A-b c D; y, a b!"), (2, "É f"), (3, None)])
    items = benchmark(spark, [(1, "a b"), (2, "c d"), (3, "é f")])
    first, second, _ = mark_contamination(docs, items).orderBy("doc_id").collect()
    assert (first.hit_spans, first.clean_text) == ([(1, 5), (6, 8)], "- x y, ")
    assert not second.contaminated
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.columns, sorted(row.doc_id for row in clean_docs.collect())) == (
        docs.columns,
        [2, 3],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = mark_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _ in brute_force_decontaminate(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, sample_dir).collect()) == sorted(
        expected
    )
