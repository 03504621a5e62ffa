"""Windowed aggregates, merged into their tables on each micro-batch.

The streams are stateless and need no watermark, so a file is counted however late it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.instants import MINUTE, to_event_time, format_window_end
from keyloom.functions.sketches import distinct_sketch
from keyloom.operators.merge import sum_per_key
from keyloom.plans.messages.counters import INTERVAL_SECONDS, KEYWORD_COUNTS
from keyloom.plans.messages.delays import is_on_time
from keyloom.plans.messages.keywords import (
    JOY,
    keyword_occurrences,
    descending_day_partition_expr,
    replay_messages,
)
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.streaming.sinks import add_to_counter_table, append_to_folder

POSITIVE_KEYWORDS = ("love", JOY)

LATE_MESSAGES_FOLDER = "diverted_messages"

ON_TIME_COUNTS = KEYWORD_COUNTS.named("keyword_counts_by_posting_time")

MOOD = TableSpec(
    "sliding_mood",
    {
        "window_end": "string",
        "positive": "bigint",
        "negative": "bigint",
        "mood": "double",
    },
    key=("window_end",),
    split_by=(descending_day_partition_expr("window_end"),),
)

REACH = TableSpec(
    "keyword_reach",
    {
        "keyword": "string",
        "window_end": "string",
        "occurrences": "bigint",
        "users": "bigint",
        "sketch": "binary",
    },
    key=("keyword", "window_end"),
    split_by=(descending_day_partition_expr("window_end"),),
)


def follow_posting_counts(
    store: Store,
    messages: DataFrame,
    every: str | None = None,
    allowed_seconds: int = 60,
) -> list[StreamingQuery]:
    """Count keywords per event-time window, routing messages that are not on time to a folder.

    Lateness depends only on a row's own timestamps, so batch boundaries do not affect the result.
    """

    def to_counts(batch: DataFrame) -> DataFrame:
        windowed = _assign_keyword_windows(batch, "ts", INTERVAL_SECONDS)
        return windowed.select("keyword", "window_end", F.lit(1)).toDF(
            *ON_TIME_COUNTS.columns
        )

    on_time = is_on_time(allowed_seconds)
    return [
        add_to_counter_table(
            messages.filter(on_time), store, ON_TIME_COUNTS, every, to_counts
        ),
        append_to_folder(messages.filter(~on_time), store, LATE_MESSAGES_FOLDER, every),
    ]


def follow_mood(
    store: Store, messages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain a mood score from -1 to 1 over a one-minute window sliding every five seconds."""
    positive = F.col("positive")
    negative = F.col("negative")

    def to_counts(batch: DataFrame) -> DataFrame:
        is_positive = F.col("keyword").isin(*POSITIVE_KEYWORDS).cast("int")
        windowed = _assign_keyword_windows(
            batch, "received_at", MINUTE, INTERVAL_SECONDS
        )
        return windowed.withColumns(
            {"positive": is_positive, "negative": 1 - is_positive}
        )

    def merge_counts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        totals = sum_per_key(df, key_columns, ["positive", "negative"])
        return totals.withColumn("mood", (positive - negative) / (positive + negative))

    return [add_to_counter_table(messages, store, MOOD, every, to_counts, merge_counts)]


def follow_keyword_reach(
    store: Store, messages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Estimate distinct users per keyword and ten-minute window using HyperLogLog sketches."""

    def build_sketches(batch: DataFrame) -> DataFrame:
        return (
            _assign_keyword_windows(batch, "received_at", 10 * MINUTE)
            .groupBy(*REACH.key)
            .agg(
                F.count("*").alias("occurrences"),
                distinct_sketch(F.col("user_id")).alias("sketch"),
            )
        )

    def merge_sketches(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*key_columns)
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.hll_union_agg("sketch").alias("sketch"),
            )
            .withColumn("users", F.hll_sketch_estimate("sketch"))
        )

    return [
        add_to_counter_table(
            messages, store, REACH, every, build_sketches, merge_sketches
        )
    ]


def _assign_keyword_windows(
    messages: DataFrame, time_column: str, seconds: int, slide: int | None = None
) -> DataFrame:
    """Return one row per keyword occurrence and containing window, labelled with ``window_end``."""
    window = F.window(
        to_event_time(F.col(time_column)),
        f"{seconds} seconds",
        f"{slide or seconds} seconds",
    )
    windowed = keyword_occurrences(messages).withColumn("span", window)
    return windowed.withColumn("window_end", format_window_end(F.col("span")))


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword counts per five-second event-time window, excluding late messages."""
    return replay_messages(follow_posting_counts, spark, data_dir).read(ON_TIME_COUNTS)


def stream_sliding_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mood score over a one-minute window sliding every five seconds."""
    return replay_messages(follow_mood, spark, data_dir).read(MOOD)


def stream_approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence counts and approximate distinct users per keyword and ten-minute window."""
    return (
        replay_messages(follow_keyword_reach, spark, data_dir)
        .read(REACH)
        .drop("sketch")
    )
