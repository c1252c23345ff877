"""Vectorized word tokenization and character n-gram hashing."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobsieve.llm.arrays import (
    to_code_points,
    deduplicate_sequences,
    expand_ranges,
    sizes_to_offsets,
    find_true_runs,
)

_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points in a character class such as ``\\p{L}``."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    table = np.zeros(len(all_chars), bool)
    for run in regex.finditer(f"[{character_class}]+", all_chars):
        table[run.start() : run.end()] = True
    return table


@dataclass(frozen=True)
class TokenizedTexts:
    """The lowercased words of a batch of texts, dictionary-encoded so each is stored only once."""

    letters: np.ndarray
    letter_offsets: np.ndarray
    occurrences: np.ndarray
    starts: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, in_word: np.ndarray) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the code points flagged in ``in_word``.

        ``occurrences`` holds each token's vocabulary index and ``starts`` its position in its text.
        ``text_offsets`` delimits the tokens of each text.
        """
        code_points, offsets = to_code_points(
            [f"{text} " for text in pc.utf8_lower(texts).to_pylist()]
        )
        is_word_char = in_word.take(code_points)
        starts, ends = find_true_runs(is_word_char)
        encoded_words = deduplicate_sequences(
            code_points[is_word_char], sizes_to_offsets(ends - starts)
        )
        text_offsets = np.searchsorted(starts, offsets)
        return cls(
            *encoded_words,
            starts - np.repeat(offsets[:-1], np.diff(text_offsets)),
            text_offsets,
        )

    def subwords(
        self, ngram_sizes: Sequence[int], hash_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each distinct word and its n-grams, and their offsets by word.

        The n-grams include a boundary marker before and after the word.
        """
        lengths = np.diff(self.letter_offsets) + 2
        word_offsets = sizes_to_offsets(lengths)
        code_points = np.full(
            word_offsets[-1] + max(ngram_sizes), _WORD_SEPARATOR, np.uint32
        )
        code_points[expand_ranges(word_offsets[:-1] + 1, lengths - 2)] = self.letters
        remaining_chars = (-expand_ranges(-lengths, lengths)).astype(np.uint32)

        hashes = np.zeros((len(remaining_chars), len(ngram_sizes) + 1), np.uint32)
        is_valid = np.zeros(hashes.shape, bool)
        ngram_hashes = np.ones(len(remaining_chars), np.uint32)
        for size in range(1, max(ngram_sizes) + 1):
            ngram_hashes = _mix_hash(
                ngram_hashes * _HASH_MULTIPLIER
                + code_points[size - 1 : size - 1 + len(remaining_chars)]
            )
            if size in ngram_sizes:
                (
                    hashes[:, ngram_sizes.index(size)],
                    is_valid[:, ngram_sizes.index(size)],
                ) = (ngram_hashes, remaining_chars >= size)
        positional_hashes = _mix_hash(
            _mix_hash(remaining_chars) + code_points[: len(remaining_chars)]
        )
        hashes[word_offsets[:-1], -1], is_valid[word_offsets[:-1], -1] = (
            segment_sums(positional_hashes, word_offsets),
            True,
        )

        counts = 1 + sum((lengths - size + 1).clip(min=0) for size in ngram_sizes)
        return (hashes[is_valid] >> (32 - hash_bits)).astype(np.intp), sizes_to_offsets(
            counts
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets along the last axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    totals = np.zeros((*values.shape[:-1], len(is_nonempty)), nonempty_sums.dtype)
    totals[..., is_nonempty] = nonempty_sums
    return totals


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 15) * _HASH_MULTIPLIER
