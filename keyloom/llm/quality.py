"""Score document quality with regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk
towards the pooled covariance and a spherical target (Friedman, 1989), and is stored as an inverse
Cholesky factor.

Text is scanned once, by :func:`with_statistics`. Fitting aggregates moments over all labelled rows,
and scoring is a column expression, so both need only the statistics.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.names import unique_column_name
from keyloom.llm.arrays import hash_windows, reduce_segments
from keyloom.llm.frames import with_text_results
from keyloom.llm.words import SPACE, Words, alphabet_of, code_points, split
from keyloom.operators.joins import skew_join

# Typical value of each ratio in prose. Ratios for short texts are smoothed towards these values.
BASELINE_RATIOS = {
    "letters": 0.8,
    "capitals": 0.02,
    "digits": 0.002,
    "symbols": 0.002,
    "punctuation": 0.03,
    "line_breaks": 0.005,
    "words": 0.16,
    "words_without_letters": 0.002,
    "stuttered_words": 0.005,
    "repeated_word_triples": 0.01,
}
STATISTICS = (*BASELINE_RATIOS, "log_length")

# Smoothing pseudocounts, equivalent to appending this much typical prose to each text.
_PRIOR_CHARACTERS, _PRIOR_WORDS = 60, 10

_PUNCTUATION = list(".,;:?'\"()-")


class Gaussian(NamedTuple):
    """A class's mean, inverse Cholesky factor and log weight (log prior plus log normaliser)."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, statistics: Column) -> Column:
        """Return the log weight minus half the squared Mahalanobis distance."""
        rows = F.array(*(F.lit(row) for row in self.whitening.tolist()))
        centred = [statistics[i] - mean for i, mean in enumerate(self.mean.tolist())]

        def add_squared_projection(acc: Column, row: Column) -> Column:
            return (
                acc
                + reduce(add, (row[i] * value for i, value in enumerate(centred))) ** 2
            )

        return (
            self.log_weight - F.aggregate(rows, F.lit(0.0), add_squared_projection) / 2
        )


class QualityModel(NamedTuple):
    """Fitted Gaussians for the poor-quality and good-quality classes."""

    poor: Gaussian
    good: Gaussian


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array with the :data:`STATISTICS` computed over the full ``text``.

    Ratios are arcsine square root transformed to stabilise their variance. Null or empty text
    gets the baseline ratios and length 0.
    """
    return with_text_results(docs, _compute_statistics, "statistics array<double>")


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.02,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the discriminant on all labelled rows.

    Args:
        doc_stats: ``doc_id`` and ``statistics``.
        labels: ``doc_id`` and ``label``, 1 for good and 0 for poor. Other labels and null ids are
            ignored, duplicates are dropped, and an id with both labels counts in both classes.
        pooling: Weight of the pooled covariance in each class covariance.
        shrinkage: Weight of a spherical covariance with the same total variance, measured on
            standardised statistics.

    If either class has no rows, every document's score is the smoothed fraction of good rows.
    """
    dim = len(STATISTICS)
    sums = _moment_sums(doc_stats, labels)
    counts = sums[:, dim, dim]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        prior_only = (
            Gaussian(np.zeros(dim), np.zeros((dim, dim)), p)
            for p in log_priors.tolist()
        )
        return QualityModel(*prior_only)

    def mean_and_covariance(moment_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moments = moment_sums / moment_sums[dim, dim]
        mean = moments[dim, :dim]
        return mean, moments[:dim, :dim] - np.outer(mean, mean)

    means, covariances = zip(*map(mean_and_covariance, sums))
    variances = np.diag(mean_and_covariance(sums.sum(axis=0))[1]) + 1e-4
    pooled = np.average(covariances, axis=0, weights=counts)
    classes = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended = (1 - pooling) * covariance + pooling * pooled
        spherical = np.diag(variances) * max(
            np.mean(np.diag(blended) / variances), 1e-3
        )
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended + max(shrinkage, 1e-6) * spherical
        )
        log_weight = float(log_prior - np.log(np.diag(factor)).sum())
        classes.append(Gaussian(mean, np.linalg.inv(factor), log_weight))
    return QualityModel(*classes)


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the posterior probability of good quality given the row's ``statistics``."""
    odds_col = unique_column_name("odds", doc_stats)
    statistics = F.col("statistics")
    poor_log_odds = model.poor.log_density(statistics) - model.good.log_density(
        statistics
    )
    scored = doc_stats.withColumn(
        odds_col, F.exp(F.least(poor_log_odds, F.lit(math.log(1e300))))
    )
    return (
        scored.drop("score")
        .withColumn("score", 1 / (1 + F.col(odds_col)))
        .drop(odds_col)
    )


def _moment_sums(doc_stats: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of the statistics vectors, each augmented with a 1, per class."""
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    augmented = F.array_append("statistics", F.lit(1.0)).alias("x")
    labelled = skew_join(
        doc_stats.select("doc_id", augmented), valid_labels, ["doc_id"]
    )
    dim = len(STATISTICS) + 1
    products = (F.sum(F.col("col") * F.col("x")[i]) for i in range(dim))
    matrix_rows = (
        labelled.select("label", "x", F.posexplode("x"))
        .groupBy("label", "pos")
        .agg(*products)
    )
    sums = np.zeros((2, dim, dim))
    for label, row, *values in matrix_rows.collect():
        sums[label, row] = values
    return sums


def _compute_statistics(texts: list[bytes]) -> list[pa.Array]:
    codes, offsets = code_points(texts)
    alphabet = alphabet_of(codes)
    is_letter = np.strings.isalpha(alphabet)
    is_space = np.strings.isspace(alphabet)
    is_digit = np.strings.isdigit(alphabet)
    is_punctuation = np.isin(alphabet, _PUNCTUATION)
    char_classes = {
        "letters": is_letter,
        "capitals": np.strings.isupper(alphabet),
        "digits": is_digit,
        "symbols": ~(is_letter | is_space | is_digit | is_punctuation),
        "punctuation": is_punctuation,
        "line_breaks": alphabet == "\n",
    }
    flags = np.packbits([*char_classes.values(), is_space], axis=0, bitorder="little")[
        0
    ].take(codes)
    masks = {
        name: flags & (1 << bit) > 0
        for bit, name in enumerate([*char_classes, "blank"])
    }
    words = split(np.where(masks.pop("blank"), np.uint32(SPACE), codes), offsets)
    char_level_counts = {
        **{
            name: reduce_segments(np.add, mask[: offsets[-1]], offsets)
            for name, mask in masks.items()
        },
        "words": words.counts,
    }
    text_lengths, columns = np.diff(offsets) - 1, []
    for counts, total, prior in (
        (char_level_counts, text_lengths, _PRIOR_CHARACTERS),
        (_count_anomalous_words(words, masks["letters"]), words.counts, _PRIOR_WORDS),
    ):
        for name, count in counts.items():
            ratio = (count + prior * BASELINE_RATIOS[name]) / (total + prior)
            columns.append(np.arcsin(np.sqrt(ratio)))
    values = np.column_stack([*columns, np.log1p(text_lengths)])
    return [pa.FixedSizeListArray.from_arrays(values.ravel(), len(STATISTICS))]


def _count_anomalous_words(
    words: Words, is_letter: np.ndarray
) -> dict[str, np.ndarray]:
    hashes, text_ids = words.hashes(), words.owners
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    # Sort by text id, then hash, so duplicate trigrams within a text are adjacent.
    trigrams = text_ids[2:] << 40 | (hash_windows(hashes, 3) >> 24).view(np.int64)
    trigrams = np.sort(trigrams[text_ids[2:] == text_ids[:-2]])
    text_ids_by_anomaly = {
        "words_without_letters": text_ids[~has_letter],
        "stuttered_words": text_ids[1:][repeats_previous],
        "repeated_word_triples": trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40,
    }
    return {
        name: np.bincount(ids, minlength=len(words.counts))
        for name, ids in text_ids_by_anomaly.items()
    }
