import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from jobsieve.llm import pieces, queries
from jobsieve.llm.pieces import Vocabulary
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)

EDGE_CASE_TEXTS = [
    "  two  spaces ",
    "a▁b ▁",
    "<s></s><unk><0x41>",
    "ﬁ́﻿\U0010ffff",
    " " * 99,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(text, scores):
    if not text:
        yield ()
    for piece in filter(text.startswith, scores):
        yield from (
            (piece, *rest)
            for rest in enumerate_segmentations(text[len(piece) :], scores)
        )


@pytest.mark.parametrize("alpha", [0.0, 0.7])
def test_sampled_segmentations_match_exact_distribution(alpha):
    scores = {
        "a": -1.0,
        "b": -2.0,
        "c": -1.5,
        "ab": -2.5,
        "ba": -1.2,
        "aba": -4.0,
        "bab": -3.0,
    }
    tokens, num_samples = list(scores), 40_000
    toy_vocabulary = Vocabulary.of(
        dict(enumerate(tokens)), list(scores.values()), list(range(7, 263)), ""
    )
    piece_ids, offsets = pieces.sample_pieces(
        toy_vocabulary, ["ababcab"] * num_samples, np.arange(num_samples), alpha
    )
    counts = Counter(
        tuple(tokens[piece_id] for piece_id in row)
        for row in np.split(piece_ids, offsets[1:-1])
    )
    weights = {
        segmentation: math.exp(alpha * sum(map(scores.get, segmentation)))
        for segmentation in enumerate_segmentations("ababcab", scores)
    }
    assert counts.keys() == weights.keys()
    for segmentation, weight in weights.items():
        assert counts[segmentation] / num_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.007
        )


def test_edge_cases_round_trip_and_match_sentencepiece_decoder(
    spark, vocabulary, library
):
    rows = make_edge_case_documents() + list(enumerate(EDGE_CASE_TEXTS))
    encoded_df = pieces.encode(documents(spark, rows), vocabulary)
    actual = pieces.decode(encoded_df, vocabulary, into="decoded").collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.lossless and row.n_pieces == len(row.piece_ids)
        assert row.decoded == library.decode(row.piece_ids) == (row.text or "")
    assert_columns_preserved(actual)


def test_multi_chunk_text_with_very_long_word_round_trips(vocabulary):
    text = "x" * 2_500_000 + " and so on." * 100_000
    sampled = pieces.sample_pieces(
        vocabulary, ["before", text], np.arange(2), alpha=0.5
    )
    assert pieces.decode_pieces(vocabulary, *sampled).to_pylist() == [
        b"before",
        text.encode(),
    ]


def test_sampling_depends_only_on_key_text_and_seed(spark, vocabulary):
    rows = [
        (doc_id, "An unbelievably internationalised tokenisation. " * 5)
        for doc_id in range(30)
    ]

    def sample_piece_ids(input_rows, num_partitions, seed):
        encoded_df = pieces.encode(
            documents(spark, input_rows, num_partitions), vocabulary, seed=seed
        )
        return {row.doc_id: tuple(row.piece_ids) for row in encoded_df.collect()}

    baseline = sample_piece_ids(rows, 1, seed=0)
    assert len(set(baseline.values())) == 30
    assert sample_piece_ids(rows[::-2], 4, seed=0).items() <= baseline.items()
    assert not sample_piece_ids(rows, 1, seed=1).items() & baseline.items()


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), None, *word_ids, -5, 10**6],
        [invalid_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        [(piece_ids,) for piece_ids in id_lists], "piece_ids array<int>"
    )
    decoded = pieces.decode(encoded_df, vocabulary).collect()
    assert [row.text for row in decoded] == ["", "", "word", "�"]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert pieces.encode(documents(spark, []), vocabulary).collect() == []
    assert (
        pieces.encode(documents(spark, [(1, None)]), vocabulary).first().piece_ids == []
    )


def test_query_round_trips_sample_data_with_bounded_token_overhead(
    spark, small_dir, library
):
    actual = queries.sample_document_pieces(spark, small_dir).collect()
    input_rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert sorted(
        (row.doc_id, library.decode(row.piece_ids)) for row in actual
    ) == sorted(input_rows)
    baseline_piece_count = sum(len(library.encode(text)) for _, text in input_rows)
    assert sum(row.n_pieces for row in actual) < 1.3 * baseline_piece_count
