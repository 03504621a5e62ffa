"""Toxicity scoring with a subsequence string-kernel SVM that is robust to obfuscated insults.

A sentence is a bag of words and is toxic if any of them is, so the model is trained and applied
as a multiple-instance SVM (Andrews et al., 2003). Every word of a clean sentence is a negative
example, and the words that best explain the toxic sentences are the positives. A text's score is
its calibrated maximum word margin, so an insult has the same effect regardless of text length.
Labels can therefore apply to single sentences or whole documents.
"""

from __future__ import annotations

from copy import copy
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    distinct,
    find,
    hash_windows,
    lengths_to_offsets,
    reduce_segments,
    release_memory,
    find_true_runs,
    split_by_size,
)
from keyloom.llm.frames import CHUNK_BYTES, with_text_results
from keyloom.llm.string_kernel import MARGIN_FLOOR, KernelSvm, train_svm
from keyloom.llm.training import Calibration, TextSample, calibrate, sample_texts
from keyloom.llm.words import (
    SPACE,
    Words,
    code_points,
    fold_letters,
    words_from_spellings,
    split,
)

# A word is an insult if it makes a text toxic with at least this probability. As a smoothing
# prior, every word gets this pseudocount of clean texts.
_INSULT_CHANCE, _CLEAN_SIGHTINGS = 0.25, 0.5
_EM_STEPS = 8

# A training text with at least this many words is a near-duplicate if most of its word trigrams
# have already been seen.
_NEAR_DUPLICATE_WORDS = 30

_MINING_ROUNDS, _NEGATIVES_PER_ROUND = 4, 1_000
_DISGUISES_PER_INSULT, _DERIVED_COST = 12, 0.5

# Placeholder for any inserted letter. No word contains it, so the SVM cannot overfit to one letter.
_NOISE_CHAR = "?"


class ToxicityModel(NamedTuple):
    """A word-level SVM and the calibration that maps a text's maximum margin to a probability."""

    machine: KernelSvm
    calibration: Calibration


class _BagsOfWords(NamedTuple):
    """Labelled texts as sets of ``vocabulary`` indices, delimited by ``offsets``."""

    vocabulary: Words
    members: np.ndarray
    offsets: np.ndarray
    toxic: np.ndarray


class _Vocabulary:
    """Assigns ids to words as they first appear. Uses arrays, which are far smaller than a dict."""

    def __init__(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)
        self._passages: list[bytes] = []

    def numbers_of(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        unique_indices, inverse = distinct(hashes)
        new_indices = unique_indices[find(self._hashes, hashes[unique_indices]) < 0]
        self._passages.append(
            " ".encode("utf-32-le").join(words.spellings(new_indices))
        )
        order = np.argsort(hashes[new_indices])
        positions = np.searchsorted(self._hashes, hashes[new_indices[order]])
        self._numbers = np.insert(self._numbers, positions, len(self._numbers) + order)
        self._hashes = np.insert(self._hashes, positions, hashes[new_indices[order]])
        return self._numbers[find(self._hashes, hashes[unique_indices])][inverse]

    def words(self) -> Words:
        return words_from_spellings(filter(None, self._passages))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 768,
    cost: float = 10.0,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on a balanced sample of labelled sentences or documents.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``, 1 for toxic and 0 for clean. Other labels are ignored.
        landmarks: Size of the Nyström basis. Up to half are insults, and the rest are the clean
            words most similar to them.
        cost: SVM penalty for a margin violation.
        max_rows: Maximum number of training texts.
        max_bytes: Maximum total size of the training texts.

    If no insults are found, every text's score is the sample's smoothed fraction of toxic texts.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    model = train_toxicity(
        sample_texts(docs, valid_labels, max_rows, max_bytes), landmarks, cost
    )
    release_memory()
    return model


def train_toxicity(sample: TextSample, landmarks: int, cost: float) -> ToxicityModel:
    """Train on an in-memory sample with several rounds of hard negative mining.

    Each insult is augmented with lower-cost examples: variants with an inserted letter as
    positives, and its halves as negatives. Clean landmarks are selected by cumulative margin over
    all rounds, since using only the last would drop each one as soon as the SVM had learned it.
    """
    bags = _build_bags_of_words(sample)
    del sample
    vocabulary = bags.vocabulary
    insult_ids, is_clean = _infer_word_labels(bags)
    insults = vocabulary.take(insult_ids).spellings()
    positives = [
        *insults,
        *(variant for insult in insults for variant in _insertion_variants(insult)),
    ]
    halves = sorted(
        {half for insult in insults for half in _word_halves(insult)} - set(insults)
    )
    negative_ids = np.empty(0, np.int64)
    margin_sums = np.zeros(len(vocabulary.starts))
    for _ in range(_MINING_ROUNDS):
        release_memory()
        hard_negatives = vocabulary.take(
            negative_ids[np.argsort(-margin_sums[negative_ids])]
        ).spellings()
        indices = np.arange(len(positives) + len(halves) + len(hard_negatives))
        is_augmented = (indices >= len(insults)) & (
            indices < len(positives) + len(halves)
        )
        svm = train_svm(
            words_from_spellings([*positives, *halves, *hard_negatives]),
            indices < len(positives),
            np.where(is_augmented, cost * _DERIVED_COST, cost),
            words_from_spellings(
                [*insults[: landmarks // 2], *hard_negatives][:landmarks]
            ),
        )
        # Score with a copy so that its large weight table is freed before the next training round.
        margins = _margins(copy(svm), vocabulary)
        margin_sums += margins
        candidates = np.setdiff1d(
            np.flatnonzero(is_clean & (margins > MARGIN_FLOOR)), negative_ids
        )
        negative_ids = np.append(
            negative_ids,
            candidates[np.argsort(-margins[candidates])[:_NEGATIVES_PER_ROUND]],
        )
    max_margins = reduce_segments(
        np.maximum, margins[bags.members], bags.offsets, MARGIN_FLOOR
    )
    # Add one calibration example per toxic text, simulating a text whose only insult is obfuscated.
    positive_margins = _margins(copy(svm), words_from_spellings(positives))
    synthetic_margins = np.resize(positive_margins, bags.toxic.sum() if insults else 0)
    is_toxic = np.append(bags.toxic, np.ones(len(synthetic_margins), bool))
    return ToxicityModel(
        svm, calibrate(np.append(max_margins, synthetic_margins), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, assuming balanced classes.

    A text that is null or has no letters gets the model's minimum score.
    """
    return with_text_results(docs, partial(_score_batch, model), "score double")


def _score_batch(model: ToxicityModel, texts: list[bytes]) -> list[np.ndarray]:
    words = _extract_word_candidates(texts)
    unique_indices, inverse = distinct(words.hashes())
    margins = _margins(model.machine, words.take(unique_indices))
    return [
        model.calibration(
            reduce_segments(np.maximum, margins[inverse], words.offsets, MARGIN_FLOOR)
        )
    ]


def _margins(svm: KernelSvm, words: Words) -> np.ndarray:
    chunks = split_by_size(words.lengths, CHUNK_BYTES // 16)
    return np.concatenate(
        [np.empty(0), *(svm.margins(words.take(chunk)) for chunk in chunks)]
    )


def _extract_word_candidates(texts: list[bytes]) -> Words:
    """Extract all runs of letters, plus rejoined forms of words like "s.pl-it" or "s p a c e d"."""
    codes, bounds = code_points(texts)
    words = split(fold_letters(codes), bounds)
    space_follows = np.logical_or.reduceat(codes <= SPACE, words.starts)[:-1]
    is_single = words.lengths == 1
    text_ids = words.owners
    run_starts, run_ends = find_true_runs(
        (~space_follows | is_single[:-1] & is_single[1:])
        & (text_ids[:-1] == text_ids[1:])
    )
    letter_offsets = lengths_to_offsets(words.lengths)
    letters = np.append(
        words.symbols[words.symbols != SPACE], words.symbols[bounds[-1] :]
    )
    starts = np.insert(letter_offsets[:-1], run_starts, letter_offsets[run_starts])
    ends = np.insert(letter_offsets[1:], run_starts, letter_offsets[run_ends + 1])
    return Words(
        letters,
        starts,
        ends,
        words.offsets + np.searchsorted(run_starts, words.offsets),
    )


def _build_bags_of_words(sample: TextSample) -> _BagsOfWords:
    """Build bags of words, dropping near-duplicates: their shared rare words look like insults."""
    vocabulary, bags, is_toxic = _Vocabulary(), [], []
    seen = np.zeros(1 << sum(map(len, sample.texts), 1).bit_length(), bool)
    for texts, labels in sample.chunks(CHUNK_BYTES // 8):
        words = _extract_word_candidates(texts)
        hashes = words.hashes()
        word_ids = vocabulary.numbers_of(words, hashes)
        for start, end, label in zip(words.offsets, words.offsets[1:], labels):
            trigrams = hash_windows(hashes[start:end], 3) % np.uint64(len(seen))
            if (
                end - start < _NEAR_DUPLICATE_WORDS
                or seen[trigrams ^ np.uint64(label)].mean() < 0.5
            ):
                bags.append(np.unique(word_ids[start:end]))
                is_toxic.append(label == 1)
            seen[trigrams ^ np.uint64(label)] = True
    del seen
    offsets = lengths_to_offsets([len(bag) for bag in bags])
    members = np.concatenate([np.empty(0, np.int32), *bags])
    return _BagsOfWords(vocabulary.words(), members, offsets, np.array(is_toxic, bool))


def _infer_word_labels(bags: _BagsOfWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary ids of insults, most frequent first, and a mask of known clean words.

    Fits a noisy-OR model in which each word has its own probability of making a text toxic.
    Expectation maximisation splits the responsibility for each toxic text among its words, so
    words that only co-occur with an insult are not flagged.
    """
    vocab_size = len(bags.vocabulary.starts)
    bag_sizes = np.diff(bags.offsets)
    candidate_ids = bags.members[np.repeat(bags.toxic, bag_sizes)]
    doc_freq = np.bincount(bags.members, minlength=vocab_size)
    toxic_freq = np.bincount(candidate_ids, minlength=vocab_size)
    base_rate = len(candidate_ids) / max(len(bags.members), 1)
    word_probs = np.maximum(toxic_freq / (doc_freq + 2) - base_rate, 1e-3) ** 2
    bag_sizes = bag_sizes[bags.toxic]
    for _ in range(_EM_STEPS):
        bag_probs = -np.expm1(
            reduce_segments(
                np.add,
                np.log1p(-word_probs[candidate_ids]),
                lengths_to_offsets(bag_sizes),
            )
        )
        responsibility = np.bincount(
            candidate_ids,
            word_probs[candidate_ids] / np.repeat(bag_probs, bag_sizes),
            vocab_size,
        )
        word_probs = responsibility / (doc_freq + _CLEAN_SIGHTINGS)
    is_insult = (word_probs >= _INSULT_CHANCE) & (toxic_freq > 1)
    insult_ids = np.flatnonzero(is_insult)
    return insult_ids[
        np.argsort(-responsibility[insult_ids], kind="stable")
    ], ~is_insult & (toxic_freq < doc_freq)


def _insertion_variants(insult: bytes) -> list[bytes]:
    """Return variants of the word, each with a noise character inserted at a different position."""
    word = insult.decode("utf-32-le")
    positions = np.unique(
        np.linspace(1, len(word) - 1, _DISGUISES_PER_INSULT).astype(int)
    ).tolist()
    return [
        (word[:pos] + _NOISE_CHAR + word[pos:]).encode("utf-32-le") for pos in positions
    ]


def _word_halves(insult: bytes) -> list[bytes]:
    word = insult.decode("utf-32-le")
    half_length = (len(word) + 1) // 2
    return [
        half.encode("utf-32-le") for half in (word[:half_length], word[-half_length:])
    ]
