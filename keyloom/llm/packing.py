"""Pack pieces into as few training sequences as possible, with per-partition optimality bounds.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is optimal and is not revisited. The rest are
rebalanced in pairs: one gets the fuller sequences and the other gets the emptier ones, which can
then be consolidated. Both are repacked and checked against their new lower bounds. Rebalancing
never increases the sequence count.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.names import unique_column_name
from keyloom.llm.arrays import lengths_to_offsets
from keyloom.llm.bin_packing import best_fit_decreasing, lower_bound
from keyloom.operators.joins import with_size_estimate, union_all
from keyloom.operators.ranking import number_rows
from keyloom.runtime import materialize, materialize_and_count

_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, part bigint, bin bigint, offset bigint, "
    "sequences bigint, lower_bound bigint"
)


class PackingResult(NamedTuple):
    """The result of :func:`pack_pieces`.

    Attributes:
        pieces: The input rows with ``sequence_id`` and ``offset``. Pieces are packed contiguously.
        certificates: The sequence count (``sequences``) and its ``lower_bound`` per ``part``.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 20_000,
    max_rounds: int = 3,
) -> PackingResult:
    """Assign each row of ``pieces`` to a sequence of at most ``capacity`` tokens.

    Args:
        pieces: Rows with a ``length`` from 1 to ``capacity``; any other length raises an error.
            Duplicate rows are separate pieces. Only the lengths are passed to the packer.
        capacity: Maximum number of tokens per sequence.
        pieces_per_partition: Target number of pieces per partition.
        max_rounds: Maximum number of rebalancing rounds. Stops early if a round does not reduce
            the sequence count.
    """

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(
            partition.sort_by("row"), partition["part"][0].as_py(), capacity
        )

    def rebalance(pair: pa.Table) -> pa.Table:
        return _rebalance_partitions(pair.sort_by("row"), capacity)

    row_col = unique_column_name("row", pieces)
    numbered = pieces.drop("sequence_id", "offset").withColumn(
        row_col, F.monotonically_increasing_id()
    )
    materialized, count = materialize_and_count(numbered)
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(F.raise_error(f"a piece's length must be from 1 to {capacity}"))
    partition_id = F.pmod(
        F.xxhash64(row_col), F.lit(max(math.ceil(count / pieces_per_partition), 1))
    )
    partitioned = materialized.select(F.col(row_col), length, partition_id).toDF(
        "row", "length", "part"
    )
    packed = materialize(
        partitioned.groupBy("part").applyInArrow(pack, _PLACEMENT_SCHEMA)
    )
    optimal = []
    exceeds_bound = F.col("sequences") > F.col("lower_bound")
    for _ in range(max_rounds):
        candidates = _certificates(packed.filter(exceeds_bound))
        num_partitions, sequences_before = candidates.agg(
            F.count("*"), F.sum("sequences")
        ).first()
        if num_partitions < 2:
            break
        optimal.append(packed.filter(~exceeds_bound))
        shuffled = number_rows(
            candidates, [F.xxhash64("part", "sequences"), F.asc("part")], "place"
        )
        pairs = shuffled.select("part", F.ceil(F.col("place") / 2).alias("pair"))
        paired = packed.join(with_size_estimate(pairs), "part").groupBy("pair")
        packed, sequences_after = materialize_and_count(
            paired.applyInArrow(rebalance, _PLACEMENT_SCHEMA), F.col("offset") == 0
        )
        if sequences_after == sequences_before:
            break
    final = union_all([*optimal, packed])
    sequence_id = (F.shiftleft("part", 32) + F.col("bin")).alias("sequence_id")
    placements = final.select(F.col("row").alias(row_col), sequence_id, "offset")
    return PackingResult(
        materialized.join(placements, row_col).drop(row_col), _certificates(final)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` and list the pieces' start ``offsets``."""
    ordered = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return ordered.select(
        "sequence_id",
        concatenated.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _certificates(packed: DataFrame) -> DataFrame:
    is_first_piece = (F.col("bin") == 0) & (F.col("offset") == 0)
    return packed.filter(is_first_piece).select("part", "sequences", "lower_bound")


def _pack_partition(
    pieces: pa.Table,
    partition_id: int,
    capacity: int,
    previous_bins: np.ndarray | None = None,
) -> pa.Table:
    """Pack one partition, keeping ``previous_bins`` if that assignment uses fewer bins."""
    lengths = pieces["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    if previous_bins is not None:
        bins = min(bins, np.unique(previous_bins, return_inverse=True)[1], key=np.max)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    prefix_sums = lengths_to_offsets(lengths[order])
    offsets[order] = (
        prefix_sums[:-1] - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return pa.table(
        {
            "row": pieces["row"],
            "length": lengths,
            "part": np.full_like(bins, partition_id),
            "bin": bins,
            "offset": offsets,
            "sequences": np.full_like(bins, bins.max() + 1),
            "lower_bound": np.full_like(bins, lower_bound(lengths, capacity)),
        }
    )


def _rebalance_partitions(pair: pa.Table, capacity: int) -> pa.Table:
    """Split two partitions' sequences by fill level, about half the pieces each, and repack."""
    partition_ids = pair["part"].to_numpy()
    _, bins = np.unique(
        partition_ids << 32 | pair["bin"].to_numpy(), return_inverse=True
    )
    bins_by_fill = np.argsort(
        np.bincount(bins, pair["length"].to_numpy()), kind="stable"
    )
    low_fill_bins = bins_by_fill[
        lengths_to_offsets(np.bincount(bins)[bins_by_fill])[:-1] < len(pair) / 2
    ]
    targets = np.where(
        np.isin(bins, low_fill_bins), partition_ids.min(), partition_ids.max()
    )
    return pa.concat_tables(
        _pack_partition(
            pair.filter(targets == target), target, capacity, bins[targets == target]
        )
        for target in np.unique(targets)
    )
