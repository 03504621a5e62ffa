"""Exact geospatial neighbour searches whose cost does not depend on point density.

Points are rows with a unique ``id``, ``lat`` and ``long``; a place is a distinct coordinate pair.
Searches use a 3D grid of cubic cells and adapt the cell size to the density around each point.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.geo import EARTH_RADIUS_M, great_circle_metres, position
from keyloom.operators.graph import connected_components
from keyloom.operators.joins import skew_join, union_all
from keyloom.operators.ranking import top_k_per_group
from keyloom.runtime import repartition_small_input, materialize, materialize_and_count

AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ["lat", "long"]

# Cells with at most this many places each are compared exhaustively; denser ones are subdivided.
PLACES_PER_CELL = 16

_HALF_CIRCUMFERENCE_M = math.ceil(math.pi * EARTH_RADIUS_M)

# At this resolution each coordinate fits in 21 bits, so all three interleave into one long.
_CURVE_UNIT_M = 10


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours at any distance, breaking ties by lowest ID.

    A place's neighbours along a Z-order curve give an upper bound on the search radius. The ball
    with that radius is then searched using at most eight cells of matching size.

    Returns:
        ``id``, ``rank``, ``neighbour_id`` and ``distance_m``.
    """
    points = _normalize_coordinates(points)
    # The search runs per place and includes the query point, so k + 1 IDs per place are enough.
    targets = materialize(
        top_k_per_group(points, COORDINATE_COLUMNS, [F.asc("id")], k + 1).withColumn(
            "at", _position()
        )
    )
    balls = materialize(_covering_balls(targets, k + 1))
    # Cell sizes are powers of two from a few metres to the Earth's size, so there are at most 25.
    cell_sizes = balls.agg(F.collect_set("side")).first()[0]
    indexed_targets = (
        repartition_small_input(targets)
        .withColumn("side", F.explode(F.lit(cell_sizes).cast("array<double>")))
        .select(
            F.struct("id", *COORDINATE_COLUMNS).alias("target"),
            "side",
            _cell(F.col("side")).alias("cell"),
        )
    )
    candidates = (
        skew_join(indexed_targets, _explode_ball_cells(balls), ["side", "cell"])
        .withColumn("distance_m", _distance_to(F.col("target")))
        .filter(F.col("distance_m") < F.col("radius"))
        .select(
            *COORDINATE_COLUMNS, "distance_m", F.col("target.id").alias("neighbour_id")
        )
    )
    closest = (
        top_k_per_group(
            candidates,
            COORDINATE_COLUMNS,
            [F.asc("distance_m"), F.asc("neighbour_id")],
            k + 1,
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.filter(
        "closest", lambda candidate: candidate["neighbour_id"] != F.col("id")
    )
    return (
        skew_join(points, closest, COORDINATE_COLUMNS)
        .select("id", F.posexplode(F.slice(neighbours, 1, k)))
        .select(
            "id", (F.col("pos") + 1).alias("rank"), "col.neighbour_id", "col.distance_m"
        )
    )


def _covering_balls(targets: DataFrame, min_targets: int) -> DataFrame:
    """Compute each place's ``radius`` covering ``min_targets`` targets and a matching cell ``side``."""

    def spread_bits(axis: str) -> Column:
        """Spread a coordinate's bits to every third position by parsing its binary form as octal."""
        return F.conv(F.bin(F.floor(F.col("at")[axis] / _CURVE_UNIT_M)), 8, 10).cast(
            "bigint"
        )

    z_order = 4 * spread_bits("x") + 2 * spread_bits("y") + spread_bits("z")
    window = (
        Window.partitionBy("piece")
        .orderBy("curve", *COORDINATE_COLUMNS)
        .rowsBetween(-2 * min_targets, 2 * min_targets)
    )
    distances = F.sort_array(F.transform("around", _distance_to))
    radius = (
        F.coalesce(F.get(distances, min_targets - 1), F.lit(_HALF_CIRCUMFERENCE_M)) + 1
    )
    return (
        targets.withColumn("curve", z_order)
        .repartitionByRange("curve", *COORDINATE_COLUMNS)
        .withColumn("piece", F.spark_partition_id())
        .withColumn(
            "around", F.collect_list(F.struct(*COORDINATE_COLUMNS)).over(window)
        )
        .filter(F.col("rank") == 1)
        .select(*COORDINATE_COLUMNS, "at", radius.alias("radius"))
        .withColumn("side", F.pow(2, F.floor(F.log2("radius")) + 2))
    )


def _explode_ball_cells(balls: DataFrame) -> DataFrame:
    """Explode each ball into one row per cell that overlaps its bounding box."""
    for axis in AXES:
        bounds = (F.col("at")[axis] + sign * F.col("radius") for sign in (-1, 1))
        cells = F.sequence(*(F.floor(bound / F.col("side")) for bound in bounds))
        balls = balls.withColumn(axis, F.explode(cells))
    return balls.select(
        *COORDINATE_COLUMNS, "radius", "side", F.struct(*AXES).alias("cell")
    )


def proximity_groups(
    points: DataFrame, max_distance_m: int, places_per_cell: int = PLACES_PER_CELL
) -> DataFrame:
    """Assign each ``id`` a ``group`` by transitively linking points within ``max_distance_m``.

    Cells are small enough that all points in a cell are connected. The graph therefore has one node
    per cell rather than per point, and one pair of points in range establishes an edge.
    """
    max_chord = (
        2
        * EARTH_RADIUS_M
        * math.sin(min((max_distance_m + 0.5) / EARTH_RADIUS_M, math.pi) / 2)
    )
    cell_size = 0.99 * max_chord / math.sqrt(3)
    positions = _normalize_coordinates(points).select("id", _position().alias("at"))
    places = materialize(positions.select("at").distinct())
    components = connected_components(
        _cell_links(places, cell_size, max_chord, places_per_cell)
    )
    point_cells = positions.select("id", _cell(F.lit(cell_size)).alias("node"))
    return skew_join(point_cells, components, ["node"], "left").select(
        "id", F.coalesce("leader", "node").alias("group")
    )


def _cell_links(
    places: DataFrame, cell_size: float, max_chord: float, places_per_cell: int
) -> DataFrame:
    """Find cell pairs linked by two places with a Euclidean distance below ``max_chord``.

    A small sample from each cell resolves most pairs. If it finds no link and either cell may have
    more places, both are subdivided and compared again until every pair is linked or out of range.
    """

    def has_neighbour(source: Column) -> Column:
        def is_within_range(target: Column) -> Column:
            return (
                _squared_norm(lambda axis: source[axis] - target[axis]) < max_chord**2
            )

        return F.exists(second["places"], is_within_range)

    def count_cells_between(axis: str) -> Column:
        return F.greatest(
            F.abs(first["cell"][axis] - second["cell"][axis]) - 1, F.lit(0)
        )

    first, second = F.col("first"), F.col("second")
    pending_pairs = _adjacent_cells(places, 2 * cell_size)
    edges = []
    for depth in itertools.count():
        subcell_size = cell_size / 2**depth
        cells = materialize(_sampled_cells(places, subcell_size, places_per_cell))
        compared_pairs, unresolved_count = materialize_and_count(
            pending_pairs.join(cells.toDF("parent_a", "first"), "parent_a")
            .join(cells.toDF("parent_b", "second"), "parent_b")
            .filter(
                (F.col("parent_a") != F.col("parent_b"))
                | (first["cell"] < second["cell"])
            )
            .filter(
                _squared_norm(count_cells_between) <= (max_chord / subcell_size) ** 2
            )
            .select(
                _ancestor_cell("first.cell", depth).alias("a"),
                _ancestor_cell("second.cell", depth).alias("b"),
                first["cell"].alias("parent_a"),
                second["cell"].alias("parent_b"),
                F.exists(first["places"], has_neighbour).alias("linked"),
                (first["crowded"] | second["crowded"]).alias("crowded"),
            ),
            F.col("crowded") & ~F.col("linked"),
        )
        edges.append(compared_pairs.filter("linked").select("a", "b"))
        pending_pairs = compared_pairs.filter("crowded").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        pending_pairs = pending_pairs.select("parent_a", "parent_b")
        if not unresolved_count or pending_pairs.isEmpty():
            return union_all(edges)


def _adjacent_cells(places: DataFrame, cell_size: float) -> DataFrame:
    """Pair each occupied cell with itself and the 13 of its 26 neighbours that sort after it."""
    pairs = places.select(_cell(F.lit(cell_size)).alias("parent_a")).distinct()
    for axis in AXES:
        cell_index = F.col("parent_a")[axis]
        pairs = pairs.withColumn(
            axis, F.explode(F.sequence(cell_index - 1, cell_index + 1))
        )
    pairs = pairs.select("parent_a", F.struct(*AXES).alias("parent_b"))
    return pairs.filter(F.col("parent_a") <= F.col("parent_b"))


def _sampled_cells(places: DataFrame, cell_size: float, max_places: int) -> DataFrame:
    """Return each occupied cell with its parent, a sample of places and whether it may have more."""
    places_with_cell = places.withColumn("cell", _cell(F.lit(cell_size)))
    return (
        top_k_per_group(places_with_cell, ["cell"], [F.xxhash64("at")], max_places + 1)
        .groupBy("cell")
        .agg(
            F.collect_list("at").alias("places"),
            (F.count("*") > max_places).alias("crowded"),
        )
        .select(
            _ancestor_cell("cell", 1).alias("parent"), F.struct("*").alias("sample")
        )
    )


def _normalize_coordinates(points: DataFrame) -> DataFrame:
    """Cast coordinates to double and set the longitude to 0 at the poles."""
    lat, long = (F.col(name).cast("double") for name in COORDINATE_COLUMNS)
    normalized_long = F.when(F.abs(lat) == 90, 0.0).otherwise(long)
    return points.select("id", lat.alias("lat"), normalized_long.alias("long"))


def _position() -> Column:
    return position(F.col("lat"), F.col("long"))


def _distance_to(place: Column) -> Column:
    return great_circle_metres(F.col("lat"), F.col("long"), place["lat"], place["long"])


def _cell(cell_size: Column) -> Column:
    return F.struct(
        *(F.floor(F.col("at")[axis] / cell_size).alias(axis) for axis in AXES)
    )


def _ancestor_cell(cell_col: str, levels: int) -> Column:
    return F.struct(
        *(F.shiftright(F.col(cell_col)[axis], levels).alias(axis) for axis in AXES)
    )


def _squared_norm(get_component: Callable[[str], Column]) -> Column:
    """Return the squared norm of the vector given by ``get_component`` for each axis."""
    return sum(F.pow(get_component(axis), 2) for axis in AXES)
