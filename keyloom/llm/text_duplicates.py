"""Detect near-duplicate documents with MinHash LSH, Bayesian pruning and exact verification.

1. Sketch every text in one pass and deduplicate identical shingle sets by digest.
2. Group documents that share a band into neighbourhoods. Only their texts are read again.
3. Compare documents within random blocks of each neighbourhood. This fully resolves small
   neighbourhoods and connects large clusters of near duplicates in linear time.
4. Use shingle counts to prune members of large neighbourhoods with too much unique text to match
   another group. Documents that only share a long passage therefore also take linear time.
5. Compare the remaining unconnected candidates tile by tile.

Tasks return a spanning forest of the verified matches rather than every matching pair.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.names import unique_column_name
from keyloom.llm.arrays import (
    distinct,
    expand_ranges,
    lengths_to_offsets,
    reduce_segments,
)
from keyloom.llm.frames import sparse_join, with_text_results
from keyloom.llm.linking import (
    TILE_KEY,
    assign_block,
    candidate_pairs,
    connected_components,
    merge_labels,
    build_neighbourhoods,
    tiles_between_groups,
    with_components,
)
from keyloom.llm.minhash import SimilarityConfig, compute_signatures
from keyloom.operators.joins import skew_join
from keyloom.operators.ranking import top_k_per_group
from keyloom.runtime import materialize, materialize_and_count

# Target documents per block. Documents above the shingle count below weigh proportionally more.
BLOCK_DOCUMENTS = 1_000
_SHINGLES_PER_DOCUMENT = 1_000


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    ``docs`` must have an integer ``doc_id`` and ``text``; no other column is read. Texts without
    words never match. Rows with the same id share a component, which any of their texts can link
    to others. Rows with a null id never match, have a null component and are kept.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        the component) and ``kept`` (whether the row has that id).
    """
    # Key nodes by (doc_id, text) so that an id with many texts does not overload a single block.
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumn("node", F.xxhash64("doc_id", "text"))
    schema = "n_shingles bigint, digest binary, keys array<bigint>"
    sketches = materialize(
        with_text_results(texts, partial(_sketch, similarity), schema).drop("text")
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    duplicate_digests = (
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    annotated = sparse_join(
        sketches.filter(is_linkable), materialize(duplicate_digests), "digest", "left"
    )
    is_duplicate = F.coalesce(F.col("first") != F.col("doc_id"), F.lit(False))
    load = (
        F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
        / block_documents
    )
    nodes = annotated.filter(~is_duplicate).select("node", "node", load, "keys")
    members = build_neighbourhoods(
        materialize(nodes.toDF("node", "rank", "load", "keys"))
    )
    duplicate_edges = annotated.filter(is_duplicate).select("doc_id", "first")
    components = _find_components(members, texts, duplicate_edges, similarity)
    return with_components(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` keeps, deduplicated by id."""
    kept_col = unique_column_name("kept", docs)
    rank_col = unique_column_name("place", docs)
    duplicate_ids = (
        near_duplicates(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("kept").alias(kept_col), F.count("*").alias("rows"))
        .filter(~F.col(kept_col) | (F.col("rows") > 1))
    )
    affected_ids, num_repeated_ids = materialize_and_count(
        duplicate_ids.drop("rows"), F.col(kept_col)
    )
    unaffected = sparse_join(docs, affected_ids, "doc_id", "left_anti").to(docs.schema)
    if not num_repeated_ids:
        return unaffected
    repeated_id_rows = sparse_join(
        docs, affected_ids.filter(kept_col), "doc_id", "left_semi"
    )
    deduplicated = top_k_per_group(
        repeated_id_rows, ["doc_id"], [F.desc("text")], 1, rank_col
    )
    return unaffected.unionByName(deduplicated.drop(rank_col))


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    duplicate_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    member_nodes = materialize(members.select("node").distinct())
    texts = materialize(
        sparse_join(texts, member_nodes, "node", "left_semi").distinct()
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            return _confirm(similarity, tile)

        return tiles.groupBy(*TILE_KEY).applyInArrow(verify_tile, "a bigint, b bigint")

    sizes = members.groupBy("hood").agg(F.ceil(F.sum("load")).alias("blocks"))
    oversized, num_oversized = materialize_and_count(sizes.filter(F.col("blocks") > 1))
    # Assign blocks twice, independently, so that overlapping blocks connect a whole large cluster.
    num_blocks = F.col("blocks")
    block_ids = F.when(
        num_blocks.isNotNull(),
        F.array(
            assign_block(num_blocks), num_blocks + assign_block(num_blocks, seed=1)
        ),
    )
    blocks = skew_join(members, oversized, ["hood"], "left").withColumn(
        "block", F.explode(block_ids.otherwise(F.array(F.lit(0))))
    )
    diagonal_tile_cols = {
        "low": F.col("block"),
        "high": F.col("block"),
        "group": F.col("doc_id"),
    }
    block_edges = find_edges(blocks.join(texts, "node").withColumns(diagonal_tile_cols))
    components = connected_components(block_edges.union(duplicate_edges))
    if not num_oversized:
        return components

    oversized_members = skew_join(members, oversized, ["hood"], "left_semi").join(
        texts.drop("text"), "node"
    )
    unresolved = _unresolved_members(oversized_members, components)
    join_keys = ["node", "doc_id"]
    unresolved_texts = (
        unresolved.select(*join_keys, "group").distinct().join(texts, join_keys)
    )
    candidates = materialize(
        unresolved.join(
            _find_link_candidates(unresolved_texts, similarity), "node", "semi"
        )
    )
    tiles = tiles_between_groups(candidates).join(texts, join_keys)
    new_edges, num_new_edges = materialize_and_count(find_edges(tiles))
    return (
        connected_components(new_edges.union(components))
        if num_new_edges
        else components
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of neighbourhoods that span multiple components, each with its ``group``."""
    labelled = with_components(members, components, "doc_id").drop("kept")
    grouped = materialize(labelled.withColumnRenamed("component_id", "group"))
    neighbourhoods = grouped.groupBy("hood").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    return skew_join(grouped, neighbourhoods.filter("mixed"), ["hood"], "left_semi")


def _find_link_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` that could match a text in another ``group``, with no false negatives.

    A text's overlap with any text in another group is bounded by the number of shingles its group
    shares with all other groups: the group's distinct shingles minus those exclusive to it.
    """

    def extract_shingles(batch: list[bytes]) -> list[list[np.ndarray]]:
        return [
            [shingles.view(np.int64) for shingles in similarity.shingle_sets(batch)]
        ]

    shingle_sets = materialize(
        with_text_results(texts, extract_shingles, "shingles array<bigint>").drop(
            "text"
        )
    )
    group_shingles = shingle_sets.select(
        "group", F.explode("shingles").alias("shingle")
    ).distinct()
    frequencies = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), F.count("*").alias("n")
    )
    exclusive = frequencies.filter(F.col("n") == 1).select(
        "group", F.lit(-1).alias("tally")
    )
    count_deltas = exclusive.union(group_shingles.select("group", F.lit(1)))
    shared_counts = count_deltas.groupBy("group").agg(F.sum("tally").alias("shared"))
    set_sizes = shingle_sets.select(
        "node", "group", F.size("shingles").cast("long").alias("size")
    )
    can_match = 100 * F.col("shared") >= similarity.percent * F.col("size")
    return (
        skew_join(set_sizes, shared_counts, ["group"]).filter(can_match).select("node")
    )


def _sketch(similarity: SimilarityConfig, texts: list[bytes]) -> list[object]:
    shingle_sets = similarity.shingle_sets(texts)
    digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
    keys = similarity.band_keys(compute_signatures(shingle_sets))
    return [
        [len(s) for s in shingle_sets],
        digests,
        pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]),
    ]


def _confirm(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs and return a spanning forest over the matching groups."""
    shingle_sets = similarity.shingle_sets(
        tile["text"].fill_null("").cast(pa.large_binary()).to_pylist()
    )
    signatures = compute_signatures(shingle_sets)
    pairs = candidate_pairs(tile)
    overlaps = _OverlapCounter(shingle_sets)
    groups = tile["group"].to_numpy()
    labels = groups.copy()
    for row in np.flatnonzero(pairs.any(axis=1)):
        unconnected = np.flatnonzero(pairs[row] & (labels != labels[row]))
        candidates = similarity.survivors(signatures, row, unconnected)
        for count_overlap in (overlaps.at_most, overlaps.exactly):
            total_sizes = overlaps.sizes[row] + overlaps.sizes[candidates]
            candidates = candidates[
                similarity.holds(count_overlap(row, candidates), total_sizes)
            ]
        if len(candidates):
            merge_labels(labels, row, candidates)
    edges = np.unique(np.column_stack([groups, labels])[groups != labels], axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


class _OverlapCounter:
    """Computes set intersection sizes, indexing only shingles that occur in more than one set."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        positions, shingle_ids = distinct(np.concatenate(shingle_sets))
        is_shared = (np.bincount(shingle_ids) > 1)[shingle_ids]
        self._counts = reduce_segments(
            np.add, is_shared, lengths_to_offsets(self.sizes)
        )
        self._numbers, self._offsets = shingle_ids[is_shared], lengths_to_offsets(
            self._counts
        )
        self._marks = np.zeros(len(positions), bool)

    def at_most(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.minimum(self._counts[row], self._counts[candidates])

    def exactly(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids = self._numbers[self._offsets[row] : self._offsets[row + 1]]
        self._marks[shingle_ids] = True
        matches = self._marks[
            self._numbers[
                expand_ranges(self._offsets[candidates], self._counts[candidates])
            ]
        ]
        self._marks[shingle_ids] = False
        return reduce_segments(
            np.add, matches, lengths_to_offsets(self._counts[candidates])
        )
