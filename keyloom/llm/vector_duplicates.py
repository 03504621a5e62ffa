"""Find near-duplicate embeddings by Hamming-table retrieval and exact cosine verification.

A candidate within half the threshold angle of its neighbourhood's centre (its first vector) is
assigned to that centre's *ball*. By the triangle inequality, all members of a ball are linked, so
large duplicate clusters are counted without pairwise comparison. The remaining candidates are
compared tile by tile, each pair only for the first table in which it collides. Tasks return link
counts and a spanning forest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.linking import (
    TILE_KEY,
    candidate_pairs,
    connected_components,
    merge_labels,
    build_neighbourhoods,
    tiles_between_groups,
    with_components,
)
from keyloom.llm.quantisation import (
    Quantiser,
    fit_quantiser,
    rescale_vectors,
    normalize_vectors,
)
from keyloom.operators.joins import skew_join
from keyloom.runtime import materialize, materialize_and_count

BLOCK_VECTORS = 500


def near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.995,
    n_tables: int = 48,
    sample_rows: int = 4_000,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity meets a threshold.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    a null or non-finite element. Each row is a separate vector, so duplicate rows link to each
    other. Rows with the same id share a connected component, and a null id has a null component.

    Args:
        embeddings: An integer ``vec_id``, ``embedding`` and ``label``. No other column is read.
        cosine: Minimum cosine similarity, computed in double precision. No link is ever below it.
        recall: Fraction of the pairs exactly at the threshold that the index must retrieve.
        n_tables: Number of Hamming tables. More tables allow longer keys and smaller buckets.
        sample_rows: Maximum number of vectors used to fit the quantiser. All rows are indexed.
        block_vectors: About half the number of vectors that a task compares at a time.

    Returns:
        For each row: ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected
        component) and ``kept`` (whether that is the row's own id).
    """
    nodes, n_vectors = materialize_and_count(
        _with_node_ids(embeddings), F.col("vector").isNotNull()
    )
    vectors = nodes.filter(F.col("vector").isNotNull())
    quantiser = fit_quantiser(
        _sample_unit_vectors(vectors, n_vectors, sample_rows), cosine, n_tables, recall
    )
    indexed = vectors.select(
        "node",
        F.xxhash64("vec_id", "vector", "node").alias("rank"),
        F.lit(1 / block_vectors).alias("load"),
        _bucket_keys(quantiser).alias("keys"),
    )
    members = build_neighbourhoods(materialize(indexed))
    balls = materialize(_assign_balls(members, vectors, cosine))
    # A vector with no ball gets a singleton group, whose negative id cannot collide with a ball id.
    grouped = members.join(balls.select("node", "ball"), "node", "left").select(
        *members.columns, F.coalesce("ball", -1 - F.col("node")).alias("group")
    )

    def rerank_tile(tile: pa.Table) -> pa.Table:
        return _rerank(quantiser, cosine, tile)

    tiles = (
        tiles_between_groups(materialize(grouped))
        .join(vectors, "node")
        .groupBy(*TILE_KEY)
    )
    tile_edges = tiles.applyInArrow(
        rerank_tile, "node bigint, links bigint, a bigint, b bigint"
    )
    ball_stats = balls.groupBy("ball").agg(
        (F.count("*") - 1).alias("links"), F.min("a").alias("b")
    )
    edges = materialize(
        tile_edges.unionByName(skew_join(balls, ball_stats, ["ball"]).drop("ball"))
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts = nodes.join(degrees, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links")
    )
    return with_components(link_counts, connected_components(edges), "vec_id")


def _with_node_ids(embeddings: DataFrame) -> DataFrame:
    """Assign each row a unique ``node`` id, and a null ``vector`` if it cannot be linked."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    is_linkable = is_valid & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return embeddings.select(
        F.monotonically_increasing_id().alias("node"),
        F.col("vec_id").cast("long"),
        F.concat_ws(" ", F.size(vector), F.col("label").cast("string")).alias("scope"),
        F.when(is_linkable, F.col("embedding")).alias("vector"),
    )


def _sample_unit_vectors(
    vectors: DataFrame, n_vectors: int, max_rows: int
) -> np.ndarray:
    """Sample 1 to ``max_rows`` vectors of the most common dimension, normalized to unit length."""
    rank = (F.xxhash64("vec_id", "vector") / 2.0**64 + 0.5) * n_vectors
    sample = (
        vectors.filter(rank < 2 * max_rows + 100)
        .orderBy(rank)
        .limit(max_rows)
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.ones((1, 1))
    dims = pc.list_value_length(sample)
    return normalize_vectors(
        _to_matrix(sample.filter(pc.equal(dims, pc.mode(dims)[0]["mode"])))
    )


def _bucket_keys(quantiser: Quantiser) -> Column:
    @F.arrow_udf("array<bigint>")
    def bucket_keys_udf(vectors: pa.Array, scope_hashes: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), quantiser.tables), np.int64)
        for dim in np.unique(dims):
            for indices in np.array_split(
                np.flatnonzero(dims == dim), len(dims) // 1_000 + 1
            ):
                if len(indices):
                    unit_vectors = normalize_vectors(_to_matrix(vectors.take(indices)))
                    keys[indices] = quantiser.keys(quantiser.codes(unit_vectors))
        scoped_keys = (keys ^ scope_hashes.to_numpy()[:, None]).ravel()
        return pa.FixedSizeListArray.from_arrays(scoped_keys, quantiser.tables).cast(
            pa.list_(pa.int64())
        )

    return bucket_keys_udf("vector", F.xxhash64("scope"))


def _assign_balls(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Assign each ``node`` near a centre to its best-ranked ``ball``, with its vector id as ``a``."""

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(
            left_col, right_col, lambda x, y: x.cast("double") * y.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    centres = vectors.select(
        F.col("node").alias("hood"),
        "scope",
        F.xxhash64("vec_id", "vector", "node").alias("rank"),
        F.col("vector").alias("centre"),
    ).join(members.filter(F.col("node") == F.col("hood")), "hood", "left_semi")
    pairs = skew_join(members.join(vectors, "node"), centres, ["hood", "scope"])
    sq_norms = dot("vector", "vector"), dot("centre", "centre")
    # The tolerance and the bounds on squared norms stop rounding errors from creating false links.
    half_angle_cos = math.sqrt((1 + cosine) / 2) + 1e-9
    in_safe_range = (F.least(*sq_norms) > 1e-150) & (F.greatest(*sq_norms) < 1e150)
    in_ball = in_safe_range & (
        dot("vector", "centre") >= half_angle_cos * F.sqrt(sq_norms[0] * sq_norms[1])
    )
    return (
        pairs.filter(in_ball)
        .groupBy("node")
        .agg(F.min("vec_id").alias("a"), F.min_by("hood", "rank").alias("ball"))
    )


def _rerank(quantiser: Quantiser, cosine: float, tile: pa.Table) -> pa.Table:
    # A tile contains multiple scopes only if two 64-bit hashes collide.
    tile = tile.filter(pc.equal(tile["scope"], tile["scope"][0]))
    vectors = rescale_vectors(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    codes = quantiser.codes(vectors / norms[:, None])
    signs = 2 * codes.astype(np.float32) - 1
    in_radius = (codes.shape[1] - signs @ signs.T) / 2 <= quantiser.radius
    is_linked = (
        candidate_pairs(tile)
        & in_radius
        & (vectors @ vectors.T / np.outer(norms, norms) >= cosine)
    )

    ids = tile["vec_id"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    labels = ids.copy()
    keys = quantiser.keys(codes) if is_linked.any() else None
    for row in np.flatnonzero(is_linked.any(axis=1)):
        neighbours = np.flatnonzero(is_linked[row])
        first_tables = (keys[neighbours] == keys[row]).argmax(axis=1)
        neighbours = neighbours[np.isin(first_tables, tile["tables"][row].as_py())]
        degrees[row] += len(neighbours)
        degrees[neighbours] += 1
        merge_labels(labels, row, neighbours)
    return pa.table(
        {"node": tile["node"], "links": degrees, "a": ids, "b": labels}
    ).filter(degrees > 0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
