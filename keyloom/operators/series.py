"""Ordered operations on long series, split into blocks so that no series overloads a task.

A *tick* is an integer position in a series, such as an hour number. It is unique within its key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_TICKS = 4_096

# Aggregate blocks of 2**22 ticks, then groups of 2**22 blocks, before the final merge per key.
_BLOCK_BITS = (22, 44)

Aggregates = Mapping[str, Callable[[str], Column]]


def with_lookback_columns(
    df: DataFrame,
    key: str,
    tick_col: str,
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_size: int = BLOCK_TICKS,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``lookback`` ticks.

    Each block is processed independently, with earlier rows in the lookback range copied into it.
    """
    source_block = F.floor(F.col(tick_col) / block_size)
    target_blocks = F.sequence(
        source_block, F.floor((F.col(tick_col) + lookback) / block_size)
    )
    window = Window.partitionBy(key, "_block").orderBy(tick_col)
    return (
        df.withColumn("_block", F.explode(target_blocks))
        .withColumns(dict(columns(window)))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def find_gaps(
    df: DataFrame,
    key: str,
    tick_col: str,
    threshold: int,
    block_size: int = BLOCK_TICKS,
) -> DataFrame:
    """Find each key's successive ticks over ``threshold`` apart, as ``before`` and ``after``.

    Most ticks are compared within their block. Only the first and last tick of each block are
    compared across blocks.
    """
    block_window = Window.partitionBy(key, "_block").orderBy("after")
    previous_tick = F.lag("after").over(block_window)
    is_boundary = previous_tick.isNull() | F.lead("after").over(block_window).isNull()
    is_gap = F.col("after") - F.col("before") > threshold
    return (
        df.select(
            key,
            F.col(tick_col).alias("after"),
            F.floor(F.col(tick_col) / block_size).alias("_block"),
        )
        .withColumns(
            {"before": previous_tick, "_block": F.when(~is_boundary, F.col("_block"))}
        )
        .filter(is_gap | F.col("_block").isNull())
        .withColumn("before", F.coalesce("before", previous_tick))
        .filter(is_gap)
        .select(key, "before", "after")
    )


def merge_spans(
    spans: DataFrame,
    group_by: Sequence[str],
    max_gap: Column | int,
    aggregates: Aggregates,
) -> DataFrame:
    """Merge each group's ``start`` to ``end`` intervals that overlap or lie within ``max_gap``.

    ``aggregates`` maps each additional column to its aggregate function.
    """
    window = Window.partitionBy(*group_by).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("start") > previous_max_end + max_gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*group_by, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
        )
        .drop("_run")
    )


def consecutive_runs(
    df: DataFrame,
    key: str,
    tick_col: str,
    aggregates: Aggregates,
    block_size: int = BLOCK_TICKS,
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of consecutive ticks per key.

    Runs are built within blocks; only those that touch a block boundary are merged across blocks.
    """
    spans = df.withColumns(
        {
            "start": F.col(tick_col),
            "end": F.col(tick_col),
            "_block": F.floor(F.col(tick_col) / block_size),
        }
    )
    is_interior = (F.col("start") % block_size != 0) & (
        (F.col("end") + 1) % block_size != 0
    )
    runs = merge_spans(spans, [key, "_block"], 1, aggregates)
    runs = runs.withColumn("_block", F.when(is_interior, F.col("_block")))
    return merge_spans(runs, [key, "_block"], 1, aggregates).drop("_block")


def summarize_changes(
    df: DataFrame, key: str, tick_col: str, value_col: str
) -> DataFrame:
    """Compute ``rows``, ``first``, ``last``, ``min``, ``max`` and ``changes`` for each key.

    ``changes`` counts rows whose value differs from the previous row. Summaries of adjacent blocks
    are merged hierarchically, so no window partition exceeds 2**22 rows.
    """
    summaries = df.select(
        key,
        F.col(tick_col).cast("bigint").alias("_start"),
        F.lit(1).alias("rows"),
        *(F.col(value_col).alias(name) for name in ("first", "last", "min", "max")),
        F.lit(0).alias("changes"),
    )
    for bits in _BLOCK_BITS:
        blocks = summaries.withColumn("_block", F.shiftright("_start", bits))
        summaries = _merge_change_summaries(blocks, [key, "_block"]).drop("_block")
    return _merge_change_summaries(summaries, [key]).drop("_start")


def _merge_change_summaries(summaries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    previous_value = F.lag("last").over(Window.partitionBy(*group_by).orderBy("_start"))
    return (
        summaries.withColumn("_changed", F.col("first") != previous_value)
        .groupBy(*group_by)
        .agg(
            F.min("_start").alias("_start"),
            F.sum("rows").alias("rows"),
            F.min_by("first", "_start").alias("first"),
            F.max_by("last", "_start").alias("last"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            (F.sum("changes") + F.count_if("_changed")).alias("changes"),
        )
    )
