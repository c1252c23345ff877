import random

import pytest

from jobsieve.llm import queries
from jobsieve.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Placeholder insults for synthetic toxic examples.
INSULTS = ["blatherskite", "snollygoster", "wisenheimer"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        prose(rng, 40) + f" {rng.choice(INSULTS)}" * (n % 4 == 0) for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (300, None), (None, "x"), (2, texts[2])]
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_detects_unseen_misspellings(spark, model):
    clean_text = prose(random.Random(1), 25)
    texts = [
        clean_text,
        f"{clean_text} BLATHERSKYTE!",
        f"snolllygosters {clean_text}",
        f"{clean_text} w1senheimer",
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [
        False,
        True,
        True,
        True,
    ]


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    rows = make_edge_case_documents() + [
        (1000, prose(random.Random(2), 30_000) + " wisenheimer" * 1000)
    ]
    actual = score_toxicity(documents(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [row.doc_id for row in actual if row.score >= 0.5] == [1000]
    assert_columns_preserved(actual)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_without_toxic_examples_returns_constant_low_score(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    constant_model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs_df, constant_model).collect()}
    assert score < 0.5


def test_training_sample_is_deduplicated_by_doc_id(spark):
    rng = random.Random(3)
    duplicate_id_rows = [
        (1, f"{prose(rng, 20)} {rng.choice(INSULTS)}") for _ in range(300)
    ]
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    model_with_duplicates, baseline_model = (
        fit_toxicity(documents(spark, [*rows, (1, None), (2, "kalo miré")]), labels_df)
        for rows in (duplicate_id_rows, [max(duplicate_id_rows)])
    )
    assert (
        model_with_duplicates.subwords.tolist()
        == baseline_model.subwords.tolist()
        != []
    )


def test_handles_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    predictions = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = [
        (true_labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in predictions
        if is_held_out and doc_id in true_labels
    ]
    assert sum(label == predicted for label, predicted in held_out) > 0.95 * len(
        held_out
    )
    assert held_out.count((1, 1)) > held_out.count((1, 0))
