"""A bag-of-subwords toxicity classifier.

A text is represented by the mean embedding of its words and their character n-grams, which feeds a
linear softmax layer; both are trained jointly (Joulin, Grave, Bojanowski and Mikolov,
"Bag of tricks for efficient text classification", 2017). An out-of-vocabulary misspelling shares
most of its n-grams, and so their embeddings, with the intended word.

A few words can make a long text toxic, and with few labels the model would overfit to its other
words. Each subword's learning rate is therefore scaled by its association with the toxic class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from jobsieve.llm.arrays import (
    expand_ranges,
    list_array,
    sizes_to_offsets,
    sizes_to_range_ids,
    struct_array,
    iter_text_chunks,
)
from jobsieve.llm.documents import bounded_sample, map_texts, text_or_empty
from jobsieve.llm.words import TokenizedTexts, character_table, segment_sums
from jobsieve.operators.skew import ensure_min_parallelism
from jobsieve.sources.scratch import materialize

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_NGRAM_SIZES = (3, 4, 5, 6)
_HASH_BITS = 20

# Pseudocount added to each subword's class-balanced document frequencies for smoothing.
_PRIOR_TEXTS = 8
# The log-odds ratio at which a subword gets the full learning rate, and the decay exponent below it.
_FULL_EVIDENCE, _STEEPNESS = 1.5, 8
_MIN_LEARNING_RATE_SCALE = 0.002
_MOMENTUM = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of the trained subword hashes (all others are zero) and the softmax parameters."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_class: int = 5_000,
    dimensions: int = 8,
    epochs: int = 80,
) -> ToxicityModel:
    """Train on at most ``texts_per_class`` untruncated texts for each of the labels 0 and 1.

    Other labels and null ids are ignored. Examples are deduplicated by id and by text, and are
    toxic if any of their labels is. An id with several texts uses the last in sort order. Texts
    stay on the executors; only their bags of subwords are collected. Unless both classes occur, the
    model gives every text the same score.
    """
    labelled = labels.where(col(label_col).isin(0, 1) & col(id_col).isNotNull())
    labelled = labelled.groupBy(col(id_col).alias("id")).agg(
        F.max(label_col).alias("label")
    )
    clean, toxic = (
        bounded_sample(labelled.where(col("label") == label), texts_per_class, "id")
        for label in (0, 1)
    )
    sample = materialize(
        docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast(clean.union(toxic)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").cast("int").alias("label"))
    )

    in_word = character_table(_WORD_CHARS)
    partition_counts = sample.mapInArrow(
        partial(_count_document_frequencies, in_word), "cell bigint, texts bigint"
    )
    totals = partition_counts.groupBy("cell").sum("texts").toArrow()
    doc_freqs = np.zeros((2, 2**_HASH_BITS))
    doc_freqs.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    lr_scales = _compute_learning_rate_scales(doc_freqs)

    build_bags = partial(_build_trainable_bags, in_word, lr_scales > 0)
    bags = map_texts(
        build_bags, "array<struct<subword: int, share: float>>", col("text")
    )
    examples = sample.select(
        xxhash64("text").alias("order"), "label", bags.alias("bag")
    )
    return _train(examples.toArrow().sort_by("order"), lr_scales, dimensions, epochs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic assuming equal class priors.

    Null, empty and wordless texts get the baseline score of a text with no trained subwords.

    Texts are never truncated, and empty input returns no rows. Other columns pass through, but an
    existing ``score`` column is overwritten. Duplicate rows each get the same result.
    """
    # Averaging and the linear layer commute, so precompute a scalar margin for each embedding.
    margins = np.zeros(2**_HASH_BITS, np.float32)
    margins[model.subwords] = np.diff(model.embeddings @ model.weights).ravel()
    score = partial(
        _score_batch, character_table(_WORD_CHARS), margins, np.diff(model.biases)
    )
    return ensure_min_parallelism(docs).withColumn(
        "score", map_texts(score, "double", text_or_empty(text_col))
    )


def _score_batch(
    in_word: np.ndarray, margins: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts.of(texts, in_word)
    subwords, offsets = words.subwords(_NGRAM_SIZES, _HASH_BITS)
    word_totals = np.stack(
        [segment_sums(margins.take(subwords), offsets), np.diff(offsets)]
    )
    margin_sums, subword_counts = segment_sums(
        word_totals.take(words.occurrences, axis=1), words.text_offsets
    )
    return pa.array(
        np.exp(-np.logaddexp(0, -(margin_sums / subword_counts.clip(min=1) + bias)))
    )


def _build_subword_bags(
    in_word: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, subword hash and relative frequency, sorted by text."""
    words = TokenizedTexts.of(texts, in_word)
    subwords, offsets = words.subwords(_NGRAM_SIZES, _HASH_BITS)
    text_word_keys = (
        sizes_to_range_ids(np.diff(words.text_offsets)) * len(offsets)
        + words.occurrences
    )
    text_word_keys, word_counts = np.unique(text_word_keys, return_counts=True)
    text_ids, word_ids = np.divmod(text_word_keys, len(offsets))
    sizes = np.diff(offsets)[word_ids]
    pairs = (
        np.repeat(text_ids << _HASH_BITS, sizes)
        | subwords[expand_ranges(offsets[word_ids], sizes)]
    )
    pairs, inverse = np.unique(pairs, return_inverse=True)
    counts = np.bincount(inverse, np.repeat(word_counts, sizes))
    text_ids, hashes = np.divmod(pairs, 2**_HASH_BITS)
    return text_ids, hashes, counts / np.bincount(text_ids, counts)[text_ids]


def _count_document_frequencies(
    in_word: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each subword, per class."""
    doc_freqs = np.zeros(2 << _HASH_BITS, np.int64)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            text_ids, hashes, _ = _build_subword_bags(in_word, batch["text"][chunk])
            np.add.at(
                doc_freqs,
                batch["label"][chunk].to_numpy()[text_ids] << _HASH_BITS | hashes,
                1,
            )
    cells = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"cell": cells, "texts": doc_freqs[cells]})


def _compute_learning_rate_scales(doc_freqs: np.ndarray) -> np.ndarray:
    """Return a scale in [0, 1] per subword, based on how overrepresented it is in toxic texts."""
    if not doc_freqs.any(axis=1).all():
        return np.zeros(doc_freqs.shape[1])
    clean_freqs, toxic_freqs = (
        doc_freqs * doc_freqs.sum() / doc_freqs.sum(axis=1, keepdims=True)
        + _PRIOR_TEXTS
    )
    log_odds = np.log(toxic_freqs / clean_freqs).clip(0, _FULL_EVIDENCE)
    lr_scales = (log_odds / (log_odds.max() or 1)) ** _STEEPNESS
    return np.where(lr_scales > _MIN_LEARNING_RATE_SCALE, lr_scales, 0)


def _build_trainable_bags(
    in_word: np.ndarray, learns: np.ndarray, texts: pa.Array
) -> pa.Array:
    text_ids, hashes, term_freqs = _build_subword_bags(in_word, texts)
    is_trainable = learns[hashes]
    entries = struct_array(
        subword=hashes[is_trainable].astype("i4"),
        share=term_freqs[is_trainable].astype("f4"),
    )
    return list_array(
        entries, np.searchsorted(text_ids[is_trainable], np.arange(len(texts) + 1))
    )


def _train(
    examples: pa.Table, lr_scales: np.ndarray, dimensions: int, epochs: int
) -> ToxicityModel:
    """Minimise class-balanced cross-entropy with full-batch Adam."""
    labels = examples["label"].to_numpy()
    bags = examples["bag"].combine_chunks()
    subwords = np.flatnonzero(lr_scales)
    class_sizes = np.bincount(labels, minlength=2)
    embeddings = np.zeros((len(subwords), dimensions))
    weights = np.random.default_rng(0).normal(size=(dimensions, 2)) / np.sqrt(
        dimensions
    )
    if not len(subwords):
        return ToxicityModel(
            subwords, embeddings, weights, np.log(class_sizes + [1.0, 0.1])
        )

    biases = np.zeros(2)
    sizes = bags.value_lengths().to_numpy()
    hashes, term_freqs = (field.to_numpy() for field in bags.flatten().flatten())
    rows = np.searchsorted(subwords, hashes)
    offsets = sizes_to_offsets(sizes)
    parameters = (embeddings, weights, biases)
    learning_rates = (12 / dimensions * lr_scales[subwords, None], 0.45, 0.15)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for epoch in range(1, epochs + 1):
        subword_logits = (embeddings @ weights).T.take(rows, axis=1) * term_freqs
        logits = segment_sums(subword_logits, offsets) + biases[:, None]
        errors = np.exp(logits - np.logaddexp(*logits)) - np.eye(2)[:, labels]
        errors /= class_sizes[labels]
        subword_errors = [
            np.bincount(rows, np.repeat(row, sizes) * term_freqs, len(subwords))
            for row in errors
        ]
        gradients = (
            (weights @ subword_errors).T,
            (subword_errors @ embeddings).T,
            errors.sum(axis=1),
        )
        for parameter, gradient, (first_moment, second_moment), lr in zip(
            parameters, gradients, moments, learning_rates
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MOMENTUM) * (gradient**2 - second_moment)
            direction = first_moment / (
                np.sqrt(second_moment * (1 - _MOMENTUM**epoch)) + 1e-12
            )
            parameter -= lr * (1 - epoch / (epochs + 1)) * direction
    return ToxicityModel(subwords, embeddings, weights, biases)
