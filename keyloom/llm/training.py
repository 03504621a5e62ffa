"""Size-limited training samples and probability calibration for classifier margins."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyloom.llm.arrays import split_by_size
from keyloom.llm.frames import CHUNK_BYTES, fetch_in_chunks
from keyloom.operators.joins import skew_join
from keyloom.operators.ranking import number_rows
from keyloom.runtime import materialize

_NEWTON_STEPS = 50


class TextSample(NamedTuple):
    """Untruncated UTF-8 texts and their labels."""

    texts: list[bytes]
    labels: list

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextSample]:
        """Yield the sample in chunks of about ``chunk_bytes`` bytes."""
        for chunk in split_by_size(
            np.array([len(text) for text in self.texts]), chunk_bytes
        ):
            yield TextSample(self.texts[chunk], self.labels[chunk])


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, balanced across labels as far as class sizes allow.

    Rows are selected in order of the added hash-based column ``turn``, so the sample does not
    depend on partitioning. Rows with a null ``label`` are excluded.
    """
    labelled = df.filter(F.col("label").isNotNull()).distinct()
    hash_fraction = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    with_counts = skew_join(labelled, labelled.groupBy("label").count(), ["label"])
    ranked = with_counts.select(
        *df.columns, (hash_fraction * F.col("count")).alias("turn")
    )
    # "turn" approximates the row's rank within its label, so filter out high ranks before sorting.
    candidates = ranked.filter(F.col("turn") < 2 * max_rows + 100)
    return candidates.orderBy("turn", *df.columns).limit(max_rows)


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TextSample:
    """Collect a balanced sample of distinct labelled texts, up to ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``. The sampled ids are broadcast, so no text is shuffled
    before it is selected. An id with multiple labels or texts yields every combination. Texts
    larger than an eighth of ``max_bytes`` are skipped. The cutoff is computed from text hashes and
    sizes, which avoids sorting the texts themselves.
    """
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids = F.broadcast(materialize(balanced_sample(matched_labels, max_rows)))
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    eligible = texts.join(sampled_ids, "doc_id").filter(
        F.length("text") <= max_bytes // 8
    )
    metadata_cols = {"hash": F.xxhash64("text"), "size": F.length("text")}
    candidates = materialize(
        eligible.select("turn", "text", "label").distinct().withColumns(metadata_cols)
    )
    keys = candidates.select("turn", "hash", "label", "size")
    selected = {}
    remaining_bytes = max_bytes
    fetch_bytes = 0
    last_key = None
    for key in _paginate_keys(keys, max_rows + 1):
        if len(selected) == max_rows or key.size > remaining_bytes:
            break
        if (key.hash, key.label) not in selected:
            selected[key.hash, key.label] = None
            remaining_bytes -= key.size
        fetch_bytes = fetch_bytes + key.size
        last_key = key
    if selected:
        to_fetch = candidates.filter(~_is_after_key(keys, last_key)).select(
            "hash", "label", "text"
        )
        for text_hash, label, text in fetch_in_chunks(to_fetch, fetch_bytes):
            selected[text_hash, label] = bytes(text)
    return TextSample(list(selected.values()), [label for _, label in selected])


def _paginate_keys(keys: DataFrame, page_size: int) -> Iterator[Row]:
    """Yield distinct ``keys`` in order using keyset pagination, collecting each page lazily."""
    remaining = keys
    while True:
        page = remaining.orderBy(*keys.columns).limit(page_size).collect()
        yield from page
        if len(page) < page_size:
            return
        remaining = keys.filter(_is_after_key(keys, page[-1]))


def _is_after_key(keys: DataFrame, key: Row) -> Column:
    return F.struct(*keys.columns) > F.struct(*map(F.lit, key)).cast(keys.schema)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -np.asarray(log_odds, np.float64)))


class Calibration(NamedTuple):
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each margin."""
        return sigmoid(self.slope * np.asarray(margins, np.float64) + self.intercept)


def calibrate(
    margins: np.ndarray, is_positive: np.ndarray, counts: np.ndarray | int = 1
) -> Calibration:
    """Fit a calibration with damped Newton steps.

    Target smoothing keeps the coefficients finite when the classes are separable. ``counts`` is
    the number of examples that each margin represents.
    """
    n_positive = (counts * is_positive).sum()
    n_negative = (counts * ~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs) * counts) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
        coefficients += step / max(1.0, np.abs(step).max())
    return Calibration(*coefficients.tolist())


def calibrate_table(scored: DataFrame) -> Calibration:
    """Fit a calibration on every row's ``margin`` and ``positive``, binning margins to 0.01."""
    histogram = scored.groupBy(F.round("margin", 2).alias("step"), "positive").count()
    return calibrate(*map(np.array, zip(*sorted(histogram.collect()))))


def threshold_for_recall(
    scored: DataFrame, calibration: Calibration, recall: float
) -> tuple[float, float]:
    """Return the highest probability threshold that meets ``recall``, and the recall achieved."""
    log_odds = (calibration.slope * F.col("margin") + calibration.intercept).alias(
        "log_odds"
    )
    ranked = number_rows(
        scored.filter("positive").select(log_odds), [F.asc("log_odds")], "rank"
    )
    total = ranked.count()
    threshold = (
        ranked.filter(F.col("rank") == int((total - 1) * (1 - recall)) + 1)
        .first()
        .log_odds
    )
    return (
        float(sigmoid(threshold)),
        ranked.filter(F.col("log_odds") >= threshold).count() / total,
    )
