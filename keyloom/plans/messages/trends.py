"""Burst detection for tracked keywords and discovery of frequent tokens worth tracking."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.instants import MINUTE, interval_index, format_epoch_seconds
from keyloom.operators.series import with_lookback_columns
from keyloom.plans.messages.keywords import MESSAGES, keyword_occurrences, tokens
from keyloom.runtime import repartition_small_input
from keyloom.sources.store import Store

# The error of a frequent-items sketch tracking n items is below this factor * input size / n.
_SKETCH_ERROR = 3.5

# Sketches are first merged in this many groups, so no task receives one from every input partition.
_MERGE_GROUPS = 256


def keyword_bursts(
    spark: SparkSession,
    data_dir: str,
    history: int = 10,
    factor: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find the minutes in which a keyword's count exceeds ``factor`` times its trailing mean.

    The mean covers the previous ``history`` minutes, so that many are skipped at the archive start.
    """

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_sum = F.sum("count").over(window.rangeBetween(-history, -1))
        return {"previous": F.coalesce(trailing_sum, F.lit(0))}

    messages = Store(spark, data_dir).read(MESSAGES)
    first_minute = messages.agg(interval_index(F.min("received_at"), MINUTE)).scalar()
    minute, count = F.col("minute"), F.col("count")
    counts = (
        keyword_occurrences(repartition_small_input(messages))
        .groupBy(
            "keyword", interval_index(F.col("received_at"), MINUTE).alias("minute")
        )
        .count()
    )
    return (
        with_lookback_columns(
            counts, "keyword", "minute", history, build_lookback_columns
        )
        .filter(minute >= first_minute + history)
        .filter((count >= min_count) & (history * count > factor * F.col("previous")))
        .select(
            "keyword",
            format_epoch_seconds(minute * MINUTE).alias("minute"),
            "count",
            "previous",
        )
    )


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent tokens using a fixed-size sketch instead of exact counts.

    Returns every token with at least ``share`` of all occurrences and none with under half of that.
    The threshold is the midpoint, and the sketch is sized to keep its error below that margin.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR / (share / 4))
    top_k = math.ceil(1 / (share / 2))
    return (
        repartition_small_input(Store(spark, data_dir).read(MESSAGES))
        .select((F.spark_partition_id() % _MERGE_GROUPS).alias("group"), "text")
        .select("group", F.explode(tokens()).alias("token"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total")
        .toDF("token", "estimate", "total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("total"))
    )
