"""Test the Gaussian discriminant quality classifier on synthetic prose and low-quality text."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from keyloom.llm.quality import STATISTICS, fit_quality, score_quality, with_statistics
from keyloom.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, to_tuples

JUNK_GENERATORS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: "### ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:4] for _ in range(15)),
]


def generate_examples(seed, count):
    rng = random.Random(seed)
    positives = [(generate_prose(rng, rng.randint(20, 200)), 1) for _ in range(count)]
    return positives + [
        (JUNK_GENERATORS[n % 4](words(rng, rng.randint(20, 200))), 0)
        for n in range(count // 2)
    ]


@pytest.fixture(scope="module")
def training(spark):
    docs_df, labels_df = make_labelled_documents(spark, generate_examples(1, 120))
    return materialize(with_statistics(docs_df)), labels_df


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def get_scores(docs_df, model):
    return [
        score
        for _, score in sorted(
            to_tuples(
                score_quality(with_statistics(docs_df), model).select("doc_id", "score")
            )
        )
    ]


def test_statistics_match_expected_values(spark):
    ((*_, values),) = to_tuples(
        with_statistics(documents(spark, [(1, "Él va va va va.\n12 #")]))
    )
    ratios = {name: math.sin(value) ** 2 for name, value in zip(STATISTICS, values)}
    assert ratios["letters"] == pytest.approx((10 + 60 * 0.8) / 80)
    assert ratios["capitals"] == pytest.approx((1 + 60 * 0.02) / 80)
    assert ratios["symbols"] == pytest.approx((1 + 60 * 0.002) / 80)
    assert ratios["stuttered_words"] == pytest.approx((2 + 10 * 0.005) / 17)
    assert ratios["words_without_letters"] == pytest.approx((2 + 10 * 0.002) / 17)
    assert values[-1] == pytest.approx(math.log(21))


def test_held_out_accuracy(spark, model):
    rows = generate_examples(2, 80)
    scores = get_scores(make_labelled_documents(spark, rows)[0], model)
    assert (
        np.mean([(score >= 0.7) == label for score, (_, label) in zip(scores, rows)])
        >= 0.98
    )


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    features = rng.normal(size=(300, num_features)) @ rng.normal(
        size=(num_features, num_features)
    )
    labels = np.arange(300) % 3 > 0
    rows = zip(range(300), features.tolist(), labels.astype(int).tolist())
    features_df = create_df(
        spark, "doc_id bigint, statistics array<double>, label int", rows
    )
    fitted_model = fit_quality(features_df, features_df, pooling=0.25, shrinkage=0.1)

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = (covariances[0] + 2 * covariances[1]) / 3
    variances = features.var(axis=0)
    densities = []
    for label, class_cov in enumerate(covariances):
        blended_cov = 0.75 * class_cov + 0.25 * pooled_cov
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.diag(variances) * np.mean(
            np.diag(blended_cov) / variances
        )
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    scores = [
        score
        for _, score in sorted(
            to_tuples(
                score_quality(features_df, fitted_model).select("doc_id", "score")
            )
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_scores_edge_case_and_duplicate_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]),
        "score statistics x",
    )
    scored_df = score_quality(with_statistics(docs_df), model)
    assert scored_df.columns == ["doc_id", "text", "x", "statistics", "score"]
    rows = to_tuples(scored_df.select("text", "score"))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and len(set(rows)) == len(
        EDGE_CASE_TEXTS
    )
    assert (
        all(0 <= score <= 1 for _, score in rows) and dict(rows)[None] == dict(rows)[""]
    )


def test_junk_at_end_of_long_text_lowers_score(spark, model):
    rng = random.Random(5)
    clean_text = generate_prose(rng, 3_000)
    clean_score, junk_score = get_scores(
        documents(
            spark,
            enumerate([clean_text, clean_text + JUNK_GENERATORS[2](words(rng, 9_000))]),
        ),
        model,
    )
    assert clean_score > 0.7 > junk_score


@pytest.mark.parametrize(
    ("kept", "score"), [("false", 1 / 2), ("label = 1", 121 / 122)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, training, kept, score
):
    features_df, labels_df = training
    fitted_model = fit_quality(features_df, labels_df.union(labels_df).filter(kept))
    assert get_scores(
        documents(spark, [(1, "a"), (2, "###")]), fitted_model
    ) == pytest.approx([score] * 2)
