"""Joins that handle skewed join keys on the left side."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.names import quoted_columns, unique_column_name
from keyloom.runtime import estimate_plan_bytes, materialize
from keyloom.sources.records import create_literal_df

# Keys with more rows than this threshold are salted.
HOT_KEY_ROWS = 50_000

# Limit the number of salted keys and the salts per key. Each remaining key and each salt bucket
# then holds at most 1/10,000 of the rows. Reaching either limit never drops rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000

TOTAL_SALTS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_plan_bytes(df) <= _broadcast_threshold(df.sparkSession)


def with_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed to give Spark a reliable size for broadcast decisions.

    Spark estimates a filter or aggregate to be about as large as its input. When that estimate
    prevents a broadcast, measuring the actual size is cheap compared to shuffling the other side.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    return materialize(df) if 0 <= threshold < estimate_plan_bytes(df) else df


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` without sending all rows of a hot key to one task.

    Spark broadcasts ``right`` if it is small enough, which avoids shuffling ``left``.
    Otherwise, the hot keys are salted.
    """
    right = with_size_estimate(right)
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    return salted_join(left, right, on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``left`` in proportion to its row count.

    Only right-side rows that match a hot key are replicated. Keys are identified by hash, so the
    hot key list takes at most ``16 * MAX_HOT_KEYS`` bytes and also handles null keys.

    Salts must not depend on row position, which can change on retry. Duplicate rows of a hot key
    are therefore collapsed to a count, split into chunks of ``hot_key_rows`` with one salt each,
    and expanded again after the join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the copied side"
        )
    hash_col, num_salts_col, salt_col, count_col, chunk_col, copies_col = (
        unique_column_name(name, left, right)
        for name in ("key_hash", "salts", "salt", "equal", "portion", "copies")
    )
    # Equal keys of different types hash differently, so cast both sides to the left side's types.
    left_types = dict(left.dtypes)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(left_types[name]) for name in on)
    ).alias(hash_col)
    key_counts = find_hot_keys(
        left.select(key_hash), [hash_col], hot_key_rows, MAX_HOT_KEYS
    ).collect()
    if not key_counts:
        return left.join(right, list(on), how)
    salt_counts = [
        (key, min(math.ceil(count / hot_key_rows), MAX_SALTS))
        for key, count in key_counts
    ]
    hot_keys = F.broadcast(
        create_literal_df(
            left.sparkSession, {hash_col: "long", num_salts_col: "int"}, salt_counts
        )
    )

    hashed_left = left.select("*", key_hash)
    columns = quoted_columns(left)
    non_hot_rows = hashed_left.join(hot_keys, hash_col, "left_anti").drop(hash_col)
    remaining = F.col(count_col) - F.col(chunk_col) * hot_key_rows
    hot_chunks = (
        hashed_left.join(hot_keys, hash_col)
        .groupBy(*columns, num_salts_col)
        .agg(F.count("*").alias(count_col))
        .withColumn(chunk_col, _explode_range(F.ceil(F.col(count_col) / hot_key_rows)))
        .select(
            *columns,
            F.pmod(F.hash(*columns) + F.col(chunk_col), num_salts_col).alias(salt_col),
            F.least(remaining, F.lit(hot_key_rows)).alias(copies_col),
        )
    )
    salted_left = non_hot_rows.withColumns(
        {salt_col: F.lit(0), copies_col: F.lit(1)}
    ).unionByName(hot_chunks)
    tagged_right = right.select("*", key_hash).join(hot_keys, hash_col, "left")
    exploded_salt = _explode_range(F.coalesce(num_salts_col, F.lit(1))).alias(salt_col)
    joined = salted_left.join(
        tagged_right.select(*quoted_columns(right), exploded_salt), [*on, salt_col], how
    )
    return joined.withColumn(copies_col, _explode_range(F.col(copies_col))).drop(
        salt_col, copies_col
    )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], threshold: int, max_keys: int
) -> DataFrame:
    """Return the ``max_keys`` most frequent keys with over ``threshold`` rows, and their counts."""
    counts = df.groupBy(*on).count().filter(F.col("count") > threshold)
    return counts.orderBy(F.desc("count"), *on).limit(max_keys)


def with_group_total(
    df: DataFrame, group_by: Sequence[str], measure_col: str, output_col: str
) -> DataFrame:
    """Add the group's sum of ``measure_col`` to every row. Group columns must not be null.

    A plain window would shuffle a whole group to one task. Instead, the window runs over at most
    ``TOTAL_SALTS`` partial sums per group, and the total is joined back on the salted key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(TOTAL_SALTS)))
    totals = (
        salted.groupBy(*group_by, "_salt")
        .agg(F.sum(measure_col).alias(output_col))
        .withColumn(output_col, F.sum(output_col).over(Window.partitionBy(*group_by)))
    )
    return salted.join(totals, [*group_by, "_salt"]).drop("_salt")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
