"""Build connected components from hash buckets without enumerating all pairs in a bucket.

Buckets with the same lowest-ranked member form a *neighbourhood*. Near duplicates that collide in
dozens of buckets are therefore shuffled to a few neighbourhoods rather than to every bucket. Large
neighbourhoods are split into *blocks* of bounded load, and a task compares two blocks at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.frames import sparse_join
from keyloom.operators.joins import skew_join
from keyloom.runtime import materialize, materialize_and_count

TILE_KEY = ("hood", "low", "high")


def build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Group the members of all buckets with more than one node into neighbourhoods.

    Args:
        nodes: ``node``, its ``rank`` within a bucket, its ``load`` as a fraction of block capacity
            and its bucket ``keys``, one per hash table.

    Returns:
        ``hood`` (the neighbourhood's lowest-ranked node), ``node``, ``load`` and the hash
        ``tables`` in which the two collide.
    """
    entries = nodes.select(
        "node", "rank", "load", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.withColumn("key", F.xxhash64("table", "key"))
    buckets = entries.groupBy("key").agg(
        F.min_by("node", "rank").alias("hood"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    return materialize(
        sparse_join(entries, shared_buckets, "key")
        .groupBy("hood", "node")
        .agg(F.max("load").alias("load"), F.collect_set("table").alias("tables"))
    )


def assign_block(num_blocks: Column, seed: int = 0) -> Column:
    """Hash each node into one of ``num_blocks`` blocks."""
    return F.pmod(F.xxhash64("hood", "node", F.lit(seed)), num_blocks)


def tiles_between_groups(members: DataFrame) -> DataFrame:
    """Replicate ``members`` so that any two in a ``hood`` with a different ``group`` share a tile.

    A tile is a pair of blocks, ``low`` and ``high``, or a single block if they are equal; each row
    records its own ``block``. Blocks of a neighbourhood's largest group are never paired with each
    other, so a large, already connected group adds only a linear amount of work.
    """
    group_loads = members.groupBy("hood", "group").agg(F.sum("load").alias("load"))
    neighbourhood_stats = group_loads.groupBy("hood").agg(
        F.max(F.struct("load", "group")).alias("largest"),
        F.sum("load").alias("total"),
        F.count("*").alias("groups"),
    )
    isolated_group = F.when(F.col("total") > 2, F.col("largest"))
    layouts = neighbourhood_stats.filter(F.col("groups") > 1).select(
        "hood",
        isolated_group["group"].alias("crowd"),
        F.coalesce(F.ceil(isolated_group["load"]), F.lit(0)).alias("inner"),
        F.greatest(F.ceil(F.col("total") - isolated_group["load"]), F.lit(1)).alias(
            "outer"
        ),
    )
    in_isolated_group = F.col("group").eqNullSafe(F.col("crowd"))
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.when(in_isolated_group, num_outer + assign_block(num_inner)).otherwise(
        assign_block(num_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_isolated_group, num_outer).otherwise(num_outer + num_inner) - 1,
    )
    # Materialize the layout first, since floating-point load sums can differ when recomputed.
    paired = skew_join(members, materialize(layouts), ["hood"]).select(
        *members.columns,
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_cols).drop("partner")


def candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return a lower-triangular mask of the row pairs to compare: same bucket, different group."""
    tables = tile["tables"].combine_chunks()
    table_ids = tables.flatten().to_numpy()
    membership = np.zeros((len(tile), table_ids.max() + 1), np.float32)
    membership[pc.list_parent_indices(tables).to_numpy(), table_ids] = 1
    groups = tile["group"].to_numpy()
    blocks = tile["block"].to_numpy()
    pairs = np.tril(membership @ membership.T > 0, -1) & (groups[:, None] != groups)
    return (
        pairs
        if tile["low"][0] == tile["high"][0]
        else pairs & (blocks[:, None] != blocks)
    )


def merge_labels(labels: np.ndarray, row: int, matches: np.ndarray) -> None:
    """Merge the components of ``row`` and its ``matches`` in place, keeping the smallest label."""
    labels_to_merge = np.append(labels[matches], labels[row])
    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node (``least``) in its component, given edges ``a``, ``b``.

    The smallest node itself is omitted. In each iteration, a node keeps only its smallest parent,
    relinks its other parents to that one and shortcuts to its grandparent (Liu and Tarjan, 2019),
    halving path lengths. Every iteration is materialized.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    edges, num_changed = materialize_and_count(
        links.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    while num_changed:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        with_min_parent = skew_join(edges, min_parents, ["node"])
        with_grandparent = skew_join(
            with_min_parent, min_parents.toDF("parent", "above"), ["parent"], "left"
        )
        relink = F.col("parent") != F.col("least")
        next_edges = with_grandparent.groupBy(
            F.when(relink, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.when(relink, F.col("least"))
            .otherwise(F.coalesce("above", "parent"))
            .alias("parent"),
        ).agg(F.max(relink | F.col("above").isNotNull()).alias("changed"))
        edges, num_changed = materialize_and_count(next_edges, F.col("changed"))
    return edges.select("node", F.col("parent").alias("least"))


def with_components(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` from :func:`connected_components`; ``kept`` flags component roots."""
    joined = skew_join(df, components.withColumnRenamed("node", key), [key], "left")
    labelled = joined.withColumn("component_id", F.coalesce("least", key)).drop("least")
    return labelled.withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
