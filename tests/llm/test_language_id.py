import random

import numpy as np
import pytest

from jobsieve.llm import queries
from jobsieve.llm.arrays import sizes_to_offsets
from jobsieve.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages, two of which share a script.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ei", "ung", "ö"],
    "cc": ["да", "ни", "ко"],
}


def generate_text(language, num_words, seed=0):
    return prose(random.Random(seed), num_words, SYLLABLES_BY_LANGUAGE[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 80, seed), language)
        for language in SYLLABLES_BY_LANGUAGE
        for seed in range(1, 9)
    ]
    rows += [(None, "aa"), ("", "bb"), ("ελληνικά", None), rows[0]]
    return fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    "labels, spread, penalty", [(1, 5, 3), (3, 9, 10), (4, 2, 400)]
)
def test_viterbi_path_score_matches_reference_recurrence(labels, spread, penalty):
    offsets = sizes_to_offsets([0, 1, 700, 0, 128, 3, 1500])
    scores = np.random.default_rng(1).integers(
        -spread, 1, (labels, offsets[-1]), np.int32
    )
    path = viterbi_decode(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(labels, np.int64)
        for word_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        num_switches = np.count_nonzero(np.diff(path[start:end]))
        assert (
            scores[path[start:end], np.arange(start, end)].sum()
            - penalty * num_switches
            == best_scores.max()
        )


def test_splits_multilingual_text_into_language_spans(spark, model):
    parts = [
        generate_text("aa", 20),
        generate_text("bb", 50).upper(),
        generate_text("cc", 1),
    ]
    text = "🙂 " + "; ".join(parts)
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    spans = [(text[span.start : span.end], span.lang) for span in row.lang_spans]
    assert (spans, row.lang_pred) == (list(zip(parts, SYLLABLES_BY_LANGUAGE)), "bb")
    assert row.score == pytest.approx(len(parts[1].replace(" ", "")) / row.n_letters)


def test_assigns_language_only_to_edge_case_rows_with_letters(spark, model):
    rows = make_edge_case_documents() + [(1000, "12 ́ 3"), (1001, "İ" * 100_000)]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.lang_pred in (
            SYLLABLES_BY_LANGUAGE if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert_columns_preserved(actual)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        generate_text("aa", 9),
        generate_text("cc", 9),
        "ελληνικά γράμματα ka",
        "123",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert sorted(
        row.doc_id for row in filter_by_language(docs_df, model).collect()
    ) == [0, 1]
    assert (
        filter_by_language(docs_df, model, languages=["cc"]).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_surprise_score_detects_unseen_language_in_known_script(spark, model):
    unseen_language_text = prose(
        random.Random(0), 40, ["sz", "czy", "prze", "wa", "ka"]
    )
    mixed_text = f"{generate_text('aa', 40)} {generate_text('bb', 40)}"
    docs_df = documents(
        spark,
        list(
            enumerate(
                [
                    mixed_text,
                    generate_text("cc", 9),
                    unseen_language_text,
                    None,
                    "ελλάς",
                ]
            )
        ),
    )
    scores = [
        row.surprise
        for row in identify_languages(docs_df, model).orderBy("doc_id").collect()
    ]
    assert max(map(abs, scores[:2])) < 0.5 and scores[2] > 3 and scores[3:] == [0, 0]
    assert filter_by_language(docs_df, model).count() == 3
    assert {
        row.doc_id
        for row in filter_by_language(docs_df, model, max_surprise=3).collect()
    } == {0, 1}


def test_language_with_many_duplicates_stays_in_training_sample(spark):
    rows = [
        (generate_text(language, 80, seed), language)
        for language in SYLLABLES_BY_LANGUAGE
        for seed in (1, 2, 3)
    ]
    labelled_df = spark.createDataFrame(rows + rows[-1:] * 5000, LABELLED_SCHEMA)
    trained_model = fit_language_model(labelled_df, texts_per_language=5)
    assert trained_model.uses_script.any(axis=1).all()
    assert (
        filter_by_language(
            documents(spark, [(1, generate_text("cc", 9))]), trained_model
        ).count()
        == 1
    )


def test_model_fitted_without_letters_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([(None, "aa"), ("12", "bb")], LABELLED_SCHEMA)
    )
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "12"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = identify_languages(documents(spark, [(1, "words")]), empty_model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        filter_by_language(
            documents(spark, [(1, "words"), (2, "12")]), empty_model
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.identify_document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
