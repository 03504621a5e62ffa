"""Word-based language identification with character n-gram back-off (Jauhiainen et al., 2016).

A word seen in any language's training data is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean log frequencies of its known n-grams, using the longest
n-gram length with a match. The predicted language has the highest total over all words in the text.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from keyloom.llm.arrays import (
    distinct,
    expand_ranges,
    find,
    hash_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    reduce_segments,
)
from keyloom.llm.frames import with_text_results
from keyloom.llm.training import sample_texts
from keyloom.llm.words import Words, split_letter_words

UNDETERMINED = "und"

# Pseudocount for features unseen in a language, normalised by the largest language's total count.
_SMOOTHING_COUNT = 0.2


class FeatureCounts(NamedTuple):
    """Word or n-gram hashes, each with a row of per-language counts."""

    hashes: np.ndarray
    rows: np.ndarray

    def plus(self, hashes: np.ndarray, language_ids: np.ndarray) -> FeatureCounts:
        """Return a copy with the count of each (hash, language) pair incremented."""
        unique_indices, inverse = distinct(hashes)
        merged = np.union1d(self.hashes, hashes[unique_indices])
        num_languages = self.rows.shape[1]
        flat_indices = (
            np.searchsorted(merged, hashes[unique_indices])[inverse] * num_languages
            + language_ids
        )
        counts = np.bincount(
            flat_indices, minlength=len(merged) * num_languages
        ).astype(np.float32)
        counts = counts.reshape(len(merged), num_languages)
        counts[np.searchsorted(merged, self.hashes)] += self.rows
        return FeatureCounts(merged, counts)

    def log_frequencies(self) -> FeatureCounts:
        """Return a copy with counts converted to smoothed log relative frequencies per language."""
        totals = np.maximum(self.rows.sum(axis=0, dtype=np.float64), 1)
        frequencies = np.maximum(
            self.rows / totals, _SMOOTHING_COUNT / totals.max(initial=1)
        )
        return FeatureCounts(self.hashes, np.log(frequencies).astype(np.float32))


class LanguageModel(NamedTuple):
    """Sorted language labels, word log frequencies, and n-gram log frequencies keyed by length."""

    languages: list[str]
    words: FeatureCounts
    ngrams: dict[int, FeatureCounts]

    def word_scores(self, words: Words) -> np.ndarray:
        """Return each word's log frequency per language, or zeros if it has no known features."""
        scores = np.zeros((len(words.starts), len(self.languages)), np.float32)
        indices = find(self.words.hashes, words.hashes())
        scores[indices >= 0] = self.words.rows[indices[indices >= 0]]
        oov_indices = np.flatnonzero(indices < 0)
        for length, table in sorted(self.ngrams.items(), reverse=True):
            hashes, word_indices = _hash_ngrams(words.take(oov_indices), length)
            indices = find(table.hashes, hashes)
            match_counts = np.bincount(
                word_indices[indices >= 0], minlength=len(oov_indices)
            )
            sums = reduce_segments(
                np.add,
                table.rows[indices[indices >= 0]],
                lengths_to_offsets(match_counts),
            )
            scores[oov_indices] = sums / np.maximum(match_counts, 1)[:, None]
            oov_indices = oov_indices[match_counts == 0]
        return scores


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    longest_ngram: int = 5,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Fit word and n-gram frequencies on a language-balanced sample of labelled texts.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and its language as ``label``. Nulls are ignored.
        longest_ngram: N-gram length at which back-off starts, counting the spaces around a word.
        max_rows: Maximum number of training texts.
        max_bytes: Maximum size of the training text, which also bounds the model size.
    """
    sample = sample_texts(docs, labels, max_rows, max_bytes)
    languages = sorted(set(sample.labels))
    vocabulary = FeatureCounts(
        np.empty(0, np.uint64), np.empty((0, len(languages)), np.float32)
    )
    ngrams = dict.fromkeys(range(1, longest_ngram + 1), vocabulary)
    for texts, chunk_labels in sample.chunks():
        words = split_letter_words(texts)
        language_ids = np.array([languages.index(label) for label in chunk_labels])[
            words.owners
        ]
        hashes = words.hashes()
        vocabulary = vocabulary.plus(hashes, language_ids)
        # OOV words resemble rare words, so count n-grams once per (word, language) in each chunk.
        unique_indices, _ = distinct(hashes + language_ids.astype(np.uint64))
        for length, table in ngrams.items():
            ngram_hashes, word_indices = _hash_ngrams(
                words.take(unique_indices), length
            )
            ngrams[length] = table.plus(
                ngram_hashes, language_ids[unique_indices][word_indices]
            )
    tables = {length: table.log_frequencies() for length, table in ngrams.items()}
    return LanguageModel(languages, vocabulary.log_frequencies(), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from ``text`` alone.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages.
    """
    return with_text_results(
        docs, partial(_identify_batch, model), "lang_pred string, score double"
    )


def _identify_batch(
    model: LanguageModel, texts: list[bytes]
) -> tuple[list[str], np.ndarray]:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = split_letter_words(texts)
    unique_indices, inverse = distinct(words.hashes())
    word_scores = model.word_scores(words.take(unique_indices)).T.astype(np.float64)
    sums = np.array(
        [reduce_segments(np.add, row[inverse], words.offsets) for row in word_scores]
    )
    # Words in a text are far from independent, so divide by the square root of the word count.
    logits = (sums - sums.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
    has_words = words.counts > 0
    predictions = np.where(
        has_words, np.array(model.languages, object)[sums.argmax(axis=0)], UNDETERMINED
    )
    return predictions.tolist(), has_words / np.exp(logits).sum(axis=0)


def _hash_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each character n-gram's hash and word index. Words are space-padded for n > 1."""
    padding = int(length > 1)
    counts = np.maximum(words.lengths + 2 * padding - length + 1, 0)
    hashes = hash_windows(words.symbols, length)[
        expand_ranges(words.starts - padding, counts)
    ]
    return hashes, lengths_to_segment_ids(counts)
