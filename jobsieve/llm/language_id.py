"""Language identification with support for mixed-language texts.

Each word's Unicode script determines its candidate languages, which are scored by Naive Bayes over
character n-grams. Viterbi decoding then finds the highest-scoring label sequence, with a fixed
penalty for each language switch. Consecutive words with the same label are merged into spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, array_position, col, get, lit

from jobsieve.functions.binding import evaluate_once
from jobsieve.llm.arrays import (
    changes,
    list_array,
    sizes_to_range_ids,
    struct_array,
    iter_text_chunks,
)
from jobsieve.llm.documents import (
    draw,
    map_texts,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from jobsieve.llm.words import TokenizedTexts, character_table, segment_sums
from jobsieve.operators.skew import ensure_min_parallelism, repartition_across_cores

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Recognized Unicode scripts. Letters from all other scripts share one extra script code.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Gujarati",
    "Gurmukhi",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Kannada",
    "Katakana",
    "Khmer",
    "Lao",
    "Latin",
    "Malayalam",
    "Myanmar",
    "Sinhala",
    "Tamil",
    "Telugu",
    "Thai",
    "Tibetan",
)

_NGRAM_SIZES = (1, 2, 3, 4)
_HASH_BITS = 17
_NUM_SCRIPT_CODES = len(SCRIPTS) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the cross-language mean when smoothing each language's n-gram frequencies.
_SMOOTHING = 0.01
# Scores are fixed-point integers so that path comparisons do not depend on batching.
_UNITS_PER_NAT = 64
_WORDS_PER_LANE = 128
_RESULT_SCHEMA = (
    "lang_pred string, score double, surprise double, n_letters bigint,"
    " lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and script usage for each language.

    ``usual_weight`` is the expected mean n-gram weight on unseen text in each language.
    """

    languages: list[str]
    weights: np.ndarray
    usual_weight: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 10_000,
) -> LanguageModel:
    """Fit n-gram and script frequencies on about ``texts_per_language`` full texts per language.

    Each language's distinct texts are sampled by hash, so duplicates do not affect the sample.
    Rows with a null language are ignored. Counting is distributed; only the model (2**17 weights
    for each of at most 256 languages) is collected to the driver.
    """
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"), col(lang_col).alias("lang")
    ).dropna()
    distinct_counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(sorted(distinct_counts_df.take(MAX_LANGUAGES + 1)))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang_col} names more than {MAX_LANGUAGES} languages."
        )

    counts = np.zeros((len(text_counts), 2**_HASH_BITS + _NUM_SCRIPT_CODES))
    if text_counts:
        lang_index = (array_position(lit(list(text_counts)), col("lang")) - 1).cast(
            "int"
        )
        sample_rate = get(
            lit([texts_per_language / count for count in text_counts.values()]),
            lang_index,
        )
        sample_df = labelled_df.where(draw("text") < sample_rate).select(
            "text", lang_index.alias("language")
        )
        partial_counts_df = repartition_across_cores(sample_df.distinct()).mapInArrow(
            partial(_count_features, _build_alphabet()), "cell bigint, n double"
        )
        totals = partial_counts_df.groupBy("cell").sum("n").toArrow()
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    parts = np.hsplit(counts, [2**_HASH_BITS])
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(min=1) for part in parts
    )
    other_lang_freqs = ngram_freqs.sum(axis=0) - ngram_freqs

    def compute_weights(freqs: np.ndarray) -> np.ndarray:
        background = (freqs + other_lang_freqs) / max(len(text_counts), 1) + 1e-9
        return (np.log(freqs + _SMOOTHING * background) / len(_NGRAM_SIZES)).astype(
            np.float32
        )

    # Use leave-one-out frequencies to estimate the mean weight on unseen text.
    singleton_freq = 1 / parts[0].sum(axis=1, keepdims=True).clip(min=1)
    expected_weight = (
        ngram_freqs * compute_weights((ngram_freqs - singleton_freq).clip(min=0))
    ).sum(axis=1)
    return LanguageModel(
        list(text_counts),
        compute_weights(ngram_freqs),
        expected_weight,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``surprise``, ``n_letters`` and ``lang_spans`` columns.

    Spans are ``[start, end)`` in code points. Each language switch costs ``switch_penalty`` nats.
    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by name.
    ``score`` is the fraction of all letters in those spans, weighted by each span's probability of
    being in that language; letters in unknown scripts lower the score. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages.

    ``surprise`` is the mean excess surprisal per n-gram, in nats, with each word scored in its
    best-fitting language. It is near 0 for trained languages, higher for gibberish and unseen
    languages in a known script, and 0 if no word is in a known script.

    Long texts are not truncated, and empty input returns no rows. Other columns are preserved
    unless an output column has the same name. Duplicate rows get identical results.
    """
    return with_struct_fields(
        ensure_min_parallelism(docs), _verdict(model, text_col, switch_penalty)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = 12.0,
    min_score: float = 0.3,
    max_surprise: float = math.inf,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: all trained ones) without modifying them.

    Drops texts with no letters and texts scoring below ``min_score``, which are mostly in an
    unknown script or too mixed for any language to reach the threshold. An unseen language in a
    known script is treated as the closest trained language unless it exceeds ``max_surprise``. If
    the training data had no letters, every text containing a letter is kept.
    """
    if not model.uses_script[:, 1:].any():
        return docs.where(col(text_col).rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "_verdict")
    prediction = col(temp_col)
    is_target_language = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    scored_df = ensure_min_parallelism(docs).withColumn(
        temp_col, evaluate_once(_verdict(model, text_col, switch_penalty))
    )
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["surprise"] <= max_surprise
    )
    return scored_df.where(is_target_language & meets_thresholds).drop(temp_col)


def viterbi_decode(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each word's label on the Viterbi path, given a ``(labels, words)`` score matrix."""
    starts, ends = text_offsets[:-1], text_offsets[1:]
    starts, ends = starts[starts < ends], ends[starts < ends]
    path_scores = _viterbi_forward(scores, starts, penalty)
    best_labels = path_scores.argmax(axis=0)

    # Backtrack: a span starts just after the last word where its label trailed the best path by
    # at least the switch penalty.
    word_indices = np.arange(scores.shape[1], dtype=np.int32)
    backpointers = np.maximum.accumulate(
        np.where(path_scores <= -penalty, word_indices, -1), axis=1
    )
    is_span_end = np.zeros(len(word_indices), bool)
    positions = ends - 1
    while len(positions):
        is_span_end[positions] = True
        positions = backpointers[best_labels[positions], positions]
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    span_ends = np.flatnonzero(is_span_end)
    return np.repeat(best_labels[span_ends], np.diff(span_ends, prepend=-1))


def _viterbi_forward(
    scores: np.ndarray, text_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return path scores per label and word, relative to the best path and floored at ``-penalty``.

    Words are split into fixed-size lanes that run in parallel from speculative initial states.
    Lanes with an incorrect initial state are recomputed. Paths converge quickly regardless of the
    initial state, so few lanes need a third pass (Maleki, Musuvathi and Mytkowicz, "Parallelizing
    dynamic programming through rank convergence", 2014).
    """
    n_labels, n_words = scores.shape
    padded = np.pad(scores, ((0, 0), (0, -n_words % _WORDS_PER_LANE)))
    carry_mask = np.ones(padded.shape[1], np.int32)
    carry_mask[text_starts] = 0
    carry_mask = carry_mask.reshape(-1, _WORDS_PER_LANE).T
    emissions = padded.reshape(n_labels, -1, _WORDS_PER_LANE).transpose(2, 0, 1)

    path_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros(emissions.shape[1:], np.int32)
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step, carry in zip(lane_scores, carry_mask[:, stale_lanes]):
            step += state * carry
            state = np.maximum(step - step.max(axis=0), -penalty, out=step)
        path_scores[:, :, stale_lanes] = lane_scores
        boundary_states = np.pad(path_scores[-1, :, :-1], ((0, 0), (1, 0)))
        stale_lanes = np.flatnonzero((boundary_states != initial_states).any(axis=0))
        initial_states = boundary_states
    return path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables by code point: a word-character flag and a script code (0 for non-letters)."""

    in_word: np.ndarray
    script: np.ndarray

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, plus the script and letter count of each distinct word."""
        words = TokenizedTexts.of(texts, self.in_word)
        script_codes = self.script.take(words.letters)
        scripts = np.maximum.reduceat(script_codes, words.letter_offsets[:-1])
        return words, scripts, segment_sums(script_codes > 0, words.letter_offsets)


def _build_alphabet() -> _Alphabet:
    is_letter = character_table(r"\p{L}")
    script = is_letter.astype(np.uint8)
    for code, name in enumerate(SCRIPTS, start=2):
        script[is_letter & character_table(rf"\p{{Script={name}}}")] = code
    return _Alphabet(character_table(r"\p{L}\p{M}"), script)


def _count_features(
    alphabet: _Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_features = 2**_HASH_BITS + _NUM_SCRIPT_CODES
    counts = defaultdict(lambda: np.zeros(n_features))
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words, scripts, _ = alphabet.read(batch["text"][chunk])
            ngrams, offsets = words.subwords(_NGRAM_SIZES, _HASH_BITS)
            word_languages = np.repeat(
                batch["language"][chunk].to_numpy(), np.diff(words.text_offsets)
            )
            for language in np.unique(word_languages).tolist():
                word_counts = np.bincount(
                    words.occurrences[word_languages == language],
                    minlength=len(scripts),
                )
                ngram_counts = np.bincount(
                    ngrams, np.repeat(word_counts, np.diff(offsets)), 2**_HASH_BITS
                )
                counts[language] += np.append(
                    ngram_counts, np.bincount(scripts, word_counts, _NUM_SCRIPT_CODES)
                )
    for language, row in counts.items():
        feature_indices = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": language * n_features + feature_indices, "n": row[feature_indices]}
        )


def _verdict(model: LanguageModel, text_col: str, switch_penalty: float) -> Column:
    if not model.languages:
        empty_weights = np.zeros((1, 2**_HASH_BITS), np.float32)
        empty_scripts = np.zeros((1, _NUM_SCRIPT_CODES), bool)
        model = LanguageModel([UNDETERMINED], empty_weights, np.zeros(1), empty_scripts)
    predict = partial(
        _predict_languages,
        model,
        _build_alphabet(),
        max(round(switch_penalty * _UNITS_PER_NAT), 1),
    )
    return map_texts(predict, _RESULT_SCHEMA, text_or_empty(text_col))


def _predict_languages(
    model: LanguageModel, alphabet: _Alphabet, penalty: int, texts: pa.Array
) -> pa.Array:
    words, scripts, letter_counts = alphabet.read(texts)
    is_known_script = model.uses_script.any(axis=0)[scripts]
    word_scores, ngram_counts = _score_words(
        model, words, model.uses_script[:, scripts]
    )
    scores = (_compute_score_gaps(word_scores, penalty) * is_known_script).take(
        words.occurrences, axis=1
    )
    labels = viterbi_decode(scores, words.text_offsets, penalty)

    word_text_ids = sizes_to_range_ids(np.diff(words.text_offsets))
    first_words = np.flatnonzero(changes(labels) | changes(word_text_ids))
    span_offsets = np.append(first_words, len(labels))
    span_labels = labels[first_words]
    span_text_ids = word_text_ids[first_words]
    span_logits = segment_sums(scores, span_offsets) / _UNITS_PER_NAT
    odds = np.exp(span_logits - span_logits.max(axis=0))
    span_probs = odds[span_labels, np.arange(len(span_labels))] / odds.sum(axis=0)

    span_letters = segment_sums(
        (letter_counts * is_known_script)[words.occurrences], span_offsets
    )
    letters_by_lang, weighted_letters = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letters_by_lang, (span_text_ids, span_labels), span_letters)
    np.add.at(weighted_letters, (span_text_ids, span_labels), span_letters * span_probs)
    predicted_langs = letters_by_lang.argmax(axis=1)
    n_letters = segment_sums(letter_counts[words.occurrences], words.text_offsets)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    last_words = span_offsets[1:] - 1
    spans = struct_array(
        start=words.starts[first_words],
        end=words.starts[last_words]
        + np.diff(words.letter_offsets)[words.occurrences[last_words]],
        lang=lang_names.take(
            np.where(span_letters > 0, span_labels, len(model.languages))
        ),
    )
    return struct_array(
        lang_pred=lang_names.take(
            np.where(n_letters > 0, predicted_langs, len(model.languages))
        ),
        score=weighted_letters[np.arange(len(texts)), predicted_langs]
        / n_letters.clip(min=1),
        surprise=_compute_surprisal(
            model,
            words,
            np.where(is_known_script, word_scores, 0),
            ngram_counts * is_known_script,
        ),
        n_letters=n_letters,
        lang_spans=list_array(
            spans, np.searchsorted(span_text_ids, np.arange(len(texts) + 1))
        ),
    )


def _score_words(
    model: LanguageModel, words: TokenizedTexts, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's score per candidate language and its n-gram count."""
    ngrams, offsets = words.subwords(_NGRAM_SIZES, _HASH_BITS)
    word_scores = np.full(candidates.shape, np.finfo(np.float32).min, np.float64)
    for language in np.flatnonzero(candidates.any(axis=1)):
        totals = segment_sums(model.weights[language].take(ngrams), offsets)
        np.copyto(word_scores[language], totals, where=candidates[language])
    return word_scores, np.diff(offsets)


def _compute_score_gaps(word_scores: np.ndarray, penalty: int) -> np.ndarray:
    """Return fixed-point scores per language and distinct word, relative to the word's best score.

    Gaps are clipped just beyond twice the penalty. A gap that large already rules a language out,
    because switching away for one word and back is cheaper.
    """
    gaps = (word_scores - word_scores.max(axis=0)) * _UNITS_PER_NAT
    return np.rint(gaps.clip(min=-2 * penalty - 1)).astype(np.int32)


def _compute_surprisal(
    model: LanguageModel,
    words: TokenizedTexts,
    word_scores: np.ndarray,
    ngram_counts: np.ndarray,
) -> np.ndarray:
    excess_surprisal = (np.outer(model.usual_weight, ngram_counts) - word_scores).min(
        axis=0
    ) * len(_NGRAM_SIZES)
    word_stats = np.stack([excess_surprisal, ngram_counts]).take(
        words.occurrences, axis=1
    )
    total, count = segment_sums(word_stats, words.text_offsets)
    return total / count.clip(min=1)
