"""Tests comparing graph, set and spatial operators with brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from keyloom.functions.geo import EARTH_RADIUS_M
from keyloom.operators.spatial import nearest_neighbours, proximity_groups
from tests.support import assert_rows, create_df, to_tuples

EDGE_SCHEMA = "a int, b int, weight int"


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[repr(label)].add(node)
    return set(map(frozenset, groups.values()))


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            old, new = labels[a], labels[b]
            labels = {
                node: new if label == old else label for node, label in labels.items()
            }
    return group_nodes_by_label(labels.items())


def count_pairs(sets):
    return Counter(
        pair for items in sets for pair in itertools.combinations(sorted(items), 2)
    )


def assert_solves_pagerank(result, weights):
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[nodes.index(a), nodes.index(b)] = weight
    matrix += matrix.T
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    solution = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    actual_nodes, weighted_degrees, scores = zip(*sorted(to_tuples(result)))
    assert list(actual_nodes) == nodes and list(weighted_degrees) == list(
        matrix.sum(axis=0)
    )
    np.testing.assert_allclose(scores, solution, rtol=1e-7)


def assert_similarity_join_matches(result, sets):
    def jaccard(a, b):
        return Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))

    rows = to_tuples(result)
    matched_names = {name for name, _, _ in rows}
    assert len(matched_names) == len(rows)
    for name, neighbour, score in rows:
        assert name != neighbour and score == float(jaccard(name, neighbour)) >= 0.6
    unmatched_scores = [
        max((jaccard(name, other) for other in sets if other != name), default=0)
        for name in sets.keys() - matched_names
    ]
    assert 1 not in unmatched_scores
    assert sum(best >= Fraction(3, 5) for best in unmatched_scores) <= 0.03 * len(
        matched_names
    )


def great_circle_distance_m(a, b):
    def to_unit_vector(lat, long):
        lat, long = math.radians(lat), math.radians(long)
        return (
            math.cos(lat) * math.cos(long),
            math.cos(lat) * math.sin(long),
            math.sin(lat),
        )

    return round(
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


@pytest.fixture
def places():
    """Dense clusters about 25 km apart, plus duplicate, antimeridian, polar and isolated points."""
    rng = random.Random(5)
    points = [(0.0, 0.0)] * 30 + [
        (rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(25)
    ]
    for lat in (40.0, 40.245, 40.51, 40.76):
        points += [
            (lat + rng.uniform(0, 0.03), rng.uniform(5, 5.03)) for _ in range(30)
        ]
    points += [
        (rng.uniform(9, 10), (rng.uniform(359.5, 360.5) % 360) - 180) for _ in range(30)
    ]
    points += [(rng.uniform(-90, -89.5), rng.uniform(-180, 180)) for _ in range(20)]
    return dict(enumerate(points))


def create_points_df(spark, points):
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    return create_df(spark, "id int, lat double, long double", rows)


@pytest.mark.usefixtures("many_partitions")
def test_nearest_neighbours_match_brute_force_across_densities(spark, places):
    expected = []
    for point_id, origin in places.items():
        candidates = sorted(
            (great_circle_distance_m(origin, coords), key)
            for key, coords in places.items()
            if key != point_id
        )
        expected += [
            (point_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(candidates[:3], 1)
        ]
    assert_rows(nearest_neighbours(create_points_df(spark, places), 3), expected)


def test_nearest_neighbours_include_antipodal_points(spark):
    antipodal_df = create_points_df(spark, {1: (0.0, 0.0), 2: (0.0, 180.0)})
    assert_rows(
        nearest_neighbours(antipodal_df, 3),
        [(1, 1, 2, 20_015_087), (2, 1, 1, 20_015_087)],
    )


def test_proximity_groups_with_subdivided_cells(spark, places):
    pairs = itertools.combinations(places, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if great_circle_distance_m(places[a], places[b]) <= 25_000
    ]
    groups_df = proximity_groups(
        create_points_df(spark, places), 25_000, places_per_cell=2
    )
    assert group_nodes_by_label(to_tuples(groups_df)) == reference_components(
        places, edges
    )
