"""Latent Dirichlet allocation by expectation maximisation (Asuncion et al., 2009).

Produces the same model as MLlib's ``em`` optimizer for the same seed. That optimizer shuffles all
document-topic counts in every iteration. Here they stay in the same partition as the document's
words, and only the fixed-size topic-word counts are aggregated across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# LCG constants from java.util.Random, and the gamma shape MLlib uses to initialize inference.
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_MASK = (1 << 48) - 1
_GAMMA_SHAPE = 100.0


class _DocumentBlock(NamedTuple):
    """A sparse document-term matrix in COO format, whose ``columns`` index into ``words``."""

    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


# A block with its document-topic and topic-word counts.
_TopicCounts = tuple[_DocumentBlock, np.ndarray, np.ndarray]


def fit_lda(documents: DataFrame, lda: LDA, features: int) -> LocalLDAModel:
    """Fit an LDA model on all ``documents``, whose word counts must be non-empty sparse vectors.

    ``lda`` supplies the features column, topic count, iteration count, seed and both priors, which
    must exceed 1. ``features`` is the vector size.
    """
    spark, topics = documents.sparkSession, lda.getK()
    document_prior = lda.getDocConcentration()[0] - 1
    word_prior = lda.getTopicConcentration() - 1
    vectors = documents.select(F.unwrap_udt(lda.getFeaturesCol()).alias("vector"))
    packed = vectors.select("vector.indices", "vector.values").mapInArrow(
        _pack_batches, "rows binary, words binary, counts binary"
    )
    sum_counts = partial(_word_totals, topics, features)
    counts_rdd = packed.rdd.mapPartitionsWithIndex(
        partial(_start, topics, lda.getSeed())
    )
    topic_word_counts = (
        counts_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        .mapPartitions(sum_counts)
        .treeReduce(np.add)
    )
    for _ in range(lda.getMaxIter()):
        topic_totals = (
            topic_word_counts.sum(axis=1, keepdims=True) + features * word_prior
        )
        word_probs = spark.sparkContext.broadcast(
            (topic_word_counts + word_prior) / topic_totals
        )
        previous_rdd = counts_rdd
        counts_rdd = counts_rdd.map(
            partial(_reassign_topics, word_probs, document_prior)
        )
        counts_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        topic_word_counts = counts_rdd.mapPartitions(sum_counts).treeReduce(np.add)
        previous_rdd.unpersist()
        word_probs.unpersist()
    counts_rdd.unpersist()
    return _to_lda_model(spark, topic_word_counts, lda)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = batch.columns
        arrays = (
            words.value_parent_indices().cast(pa.int32()),
            words.flatten(),
            counts.flatten(),
        )
        packed = [pa.array([array.to_numpy().tobytes()]) for array in arrays]
        yield pa.record_batch(packed, ["rows", "words", "counts"])


def _start(
    topics: int, seed: int, partition: int, packs: Iterable[Row]
) -> Iterator[_TopicCounts]:
    """Randomly initialize the soft topic assignments of every word in every document."""
    state = ((seed + partition) ^ _MULTIPLIER) & _MASK
    for rows, words, counts in packs:
        words, columns = np.unique(np.frombuffer(words, np.int32), return_inverse=True)
        rows = np.frombuffer(rows, np.int32)
        counts = np.frombuffer(counts)
        samples, state = _java_uniform(state, len(rows) * topics)
        block = _DocumentBlock(words, rows, columns.astype(np.int32), counts)
        yield _count_topics(block, samples.reshape(-1, topics).T)


def _java_uniform(state: int, count: int) -> tuple[np.ndarray, int]:
    """Return ``count`` uniform samples and the new state, using Java's RNG to match MLlib."""
    powers = np.cumprod(np.full(2 * count, _MULTIPLIER, np.uint64))
    sums = np.cumsum(powers) - powers + np.uint64(1)
    states = (powers * np.uint64(state) + sums * np.uint64(_INCREMENT)) & np.uint64(
        _MASK
    )
    return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53, int(states[-1])


def _reassign_topics(
    chances: Broadcast, document_prior: float, tally: _TopicCounts
) -> _TopicCounts:
    """Run the E-step: reassign words by topic-word probability and document-topic weight."""
    block, doc_topic_counts, _ = tally
    weights = chances.value.take(block.words, axis=1).take(block.columns, axis=1)
    weights *= (doc_topic_counts + document_prior).take(block.rows, axis=1)
    return _count_topics(block, weights)


def _count_topics(block: _DocumentBlock, weights: np.ndarray) -> _TopicCounts:
    weights *= block.counts / weights.sum(axis=0)
    doc_topic_counts = np.stack(
        [np.bincount(block.rows, topic_weights) for topic_weights in weights]
    )
    return (
        block,
        doc_topic_counts,
        np.stack(
            [np.bincount(block.columns, topic_weights) for topic_weights in weights]
        ),
    )


def _word_totals(
    topics: int, features: int, tallies: Iterable[_TopicCounts]
) -> Iterator[np.ndarray]:
    totals = np.zeros((topics, features))
    for block, _, topic_word_counts in tallies:
        totals[:, block.words] += topic_word_counts
    yield totals


def _to_lda_model(
    spark: SparkSession, topic_word_counts: np.ndarray, lda: LDA
) -> LocalLDAModel:
    """Wrap topic-word counts in an MLlib model that scores like one fitted by MLlib."""
    (topics, features), spark_package = (
        topic_word_counts.shape,
        spark._jvm.org.apache.spark,
    )
    mllib_model = callJavaFunc(
        spark.sparkContext,
        spark_package.mllib.clustering.LocalLDAModel,
        DenseMatrix(features, topics, topic_word_counts.ravel()),
        DenseVector([lda.getDocConcentration()[0]] * topics),
        lda.getTopicConcentration(),
        _GAMMA_SHAPE,
    )
    ml_model = spark_package.ml.clustering.LocalLDAModel(
        lda.uid, features, mllib_model, spark._jsparkSession
    )
    return LocalLDAModel(ml_model).setFeaturesCol(lda.getFeaturesCol())
