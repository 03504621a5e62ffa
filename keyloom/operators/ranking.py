"""Top-k reports and row numbering that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.joins import with_size_estimate
from keyloom.runtime import checkpoint

OTHERS = "Others"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only ``k``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_k_with_others(
    counts: DataFrame,
    group_col: str,
    label_col: str,
    measure_col: str,
    k: int,
    always: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` labels by measure, plus a row that sums the rest.

    Ties are broken by ascending label. The remainder row has rank ``k + 1``, the label ``Others``,
    and a measure of 0 if no labels remain. Groups in ``always`` get this row even when empty.
    """
    top_k = top_k_per_group(
        counts, [group_col], [F.desc(measure_col), F.asc(label_col)], k
    )
    others_cols = [F.lit(k + 1).alias("rank"), F.lit(OTHERS).alias(label_col)]
    all_as_others = counts.select(group_col, *others_cols, measure_col)
    top_k_with_deductions = top_k.select(
        group_col,
        F.inline(
            F.array(
                F.struct("rank", label_col, measure_col),
                F.struct(*others_cols, (-F.col(measure_col)).alias(measure_col)),
            )
        ),
    )
    entries = all_as_others.unionByName(top_k_with_deductions)
    if always:
        required_groups = counts.sparkSession.tvf.explode(F.lit(list(always))).toDF(
            group_col
        )
        entries = entries.unionByName(
            required_groups.select(group_col, *others_cols, F.lit(0).alias(measure_col))
        )
    return entries.groupBy(group_col, "rank", label_col).agg(
        F.sum(measure_col).alias(measure_col)
    )


def skip_top_k(
    df: DataFrame, key: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Drop the top ``k`` rows without sorting the rest. ``key`` must uniquely identify a row."""
    top_keys = df.orderBy(*order_by).limit(k).select(key)
    return df.join(top_keys, key, "left_anti")


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort ``df`` globally and assign consecutive row numbers starting at 1.

    The output partitions follow the sort order. Only one count per partition is collected to the
    driver.
    """
    sorted_df = _range_sort_with_index(df, order_by)
    sizes = dict(sorted_df.groupBy("_piece").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    row_number = F.get(offset_array, F.col("_piece")) + F.col("_index") + 1
    return sorted_df.withColumn(output_col, row_number).drop("_piece", "_index")


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "rank",
) -> DataFrame:
    """Assign consecutive row numbers starting at 1 within groups of any size.

    A range sort splits large groups across partitions. A row's rank is its position among the
    group's rows in its partition plus the group's row count in earlier partitions, so the only
    window runs over one row per group and partition.
    """
    grouped = df.withColumn("_group", F.struct(*group_by))
    sorted_df = _range_sort_with_index(grouped, [*map(F.asc, group_by), *order_by])
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_piece"))
    offsets = (
        sorted_df.groupBy("_group", "_piece")
        .agg(F.count("*").alias("_rows"), F.max("_index").alias("_last"))
        .select("_group", "_piece", (running_count - F.col("_last")).alias("_shift"))
    )
    return sorted_df.join(with_size_estimate(offsets), ["_group", "_piece"]).select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias(output_col)
    )


def row_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)


def _range_sort_with_index(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-sort ``df`` and add each row's partition ID and index within that partition.

    Range boundaries are sampled, so the result is checkpointed: counting the rows per partition
    and reading them must use the same boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {"_piece": F.spark_partition_id(), "_index": row_in_partition()}
    return checkpoint(sorted_df.withColumns(position_cols))
