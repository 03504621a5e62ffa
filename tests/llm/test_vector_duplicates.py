"""Tests for near-duplicate embeddings, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from keyloom.llm.quantisation import fit_quantiser, learn_rotation, normalize_vectors
from keyloom.llm.vector_duplicates import near_duplicate_vectors
from tests.llm.corpus import SCHEMAS, min_id_per_component, with_conflicting_columns
from tests.support import assert_rows, create_df, to_tuples


def generate_clusters(seed, sizes, spread, dimension=32, shift=0.0):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(shift, size=(len(sizes), dimension)), sizes, axis=0)
    noise = rng.normal(size=centres.shape) * rng.uniform(
        *spread, size=(len(centres), 1)
    )
    return (centres + noise).astype(np.float32)


def get_actual_and_expected(spark, vectors, labels, **settings):
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    min_ids = min_id_per_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), min_ids[n], min_ids[n] == n)
        for n in range(len(unit_vectors))
    ]
    df = create_df(
        spark, SCHEMAS["embeddings"], zip(min_ids, vectors.tolist(), labels.tolist())
    )
    return sorted(to_tuples(near_duplicate_vectors(df, **settings))), expected


@pytest.mark.usefixtures("no_broadcast")
def test_each_pair_in_tiled_cluster_is_counted_once(spark):
    vectors = generate_clusters(1, [300, 40, *[2] * 30, *[1] * 50], spread=(0.0, 0.35))
    actual, expected = get_actual_and_expected(
        spark, vectors, np.arange(450) // 225, recall=1.0, block_vectors=25
    )
    assert actual == expected


@pytest.mark.parametrize(("dimension", "shift"), [(64, 0.0), (200, 1.0), (3, 0.0)])
def test_high_recall_near_threshold_without_false_positives(spark, dimension, shift):
    vectors = generate_clusters(2, [3] * 300, (0.24, 0.3 + shift / 8), dimension, shift)
    actual, expected = get_actual_and_expected(
        spark, vectors, np.zeros(900, int), sample_rows=300
    )
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected) > 500


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
        (4, [1.0, 2.0], 2),
    ]
    rows += [
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(8, [1.0, 2.0, 0.0], 1), (9, [1.0, 2.0, 0.1], 1), (9, [1.0, 2.0, 0.1], 1)]
    df = create_df(spark, "vec_id int, embedding array<double>, label int", rows)
    singletons = [(n, 0, n, True) for n in (4, 5, 6, 7, None, *range(100, 112))]
    duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (8, 2, 8, True),
        *[(9, 2, 8, False)] * 2,
    ]
    assert_rows(
        near_duplicate_vectors(
            with_conflicting_columns(df, "node vector kept n_links")
        ),
        singletons + duplicates,
    )


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2_000, 16)) * np.geomspace(3, 0.1, 16)

    def compute_error(rotated):
        return np.square(np.sign(rotated) - rotated).mean()

    random_rotation_error = compute_error(
        points @ np.linalg.qr(rng.normal(size=(16, 16)))[0]
    )
    assert (
        compute_error(points @ learn_rotation(points, rng))
        < random_rotation_error
        < compute_error(points)
    )
    unit_vectors = normalize_vectors(points + 0.2)
    codes = fit_quantiser(unit_vectors, 0.93, 8, 0.9).codes(unit_vectors)
    assert codes.mean(axis=0) == pytest.approx(0.5, abs=0.06)
