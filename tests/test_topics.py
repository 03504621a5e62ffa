"""Check that LDA matches MLlib while avoiding its per-iteration shuffle of all documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from keyloom.operators.topics import fit_lda
from keyloom.plans.messages import topics
from keyloom.runtime import materialize, setting
from tests.support import create_df


def test_lda_matches_mllib_across_partitions_and_arrow_batches(spark):
    rng = random.Random(3)
    token_lists = [
        [f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 9))]
        for _ in range(200)
    ]
    tokens_df = materialize(
        create_df(spark, "words array<string>", zip(token_lists)).repartition(3)
    )
    features_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=32
    ).transform(tokens_df)
    lda = LDA(
        k=3,
        optimizer="em",
        maxIter=4,
        docConcentration=[1.01],
        topicConcentration=1.001,
        seed=7,
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        actual = fit_lda(features_df, lda, 32)
        expected = lda.fit(features_df)
    assert np.allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-9
    )
    assert actual.estimatedDocConcentration() == expected.estimatedDocConcentration()


def test_fit_topics_returns_local_model_and_counts_all_tokens(spark):
    tokens_df = spark.range(50, numPartitions=1).selectExpr(
        "array(string(id), 'all') AS words"
    )
    model = topics.fit_topics(tokens_df, 2).stages[-1]
    assert not model.isDistributed() and np.isclose(
        model.topicsMatrix().toArray().sum(), 100
    )
