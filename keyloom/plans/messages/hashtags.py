"""Top hashtags per five-minute tumbling window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.instants import MINUTE, interval_index, format_epoch_seconds
from keyloom.operators.joins import skew_join
from keyloom.operators.ranking import top_k_with_others
from keyloom.plans.messages.keywords import (
    descending_day_partition_expr,
    replay_messages,
    tokens,
)
from keyloom.sources.spec import TableSpec, hash_partition_expr
from keyloom.sources.store import Store
from keyloom.sources.versions import Load
from keyloom.streaming.sinks import for_each_batch, is_fresh_start

WINDOW_SECONDS = 5 * MINUTE

HASHTAG_COUNTS = TableSpec(
    "hashtag_counts",
    {"window_end": "string", "hashtag": "string", "count": "bigint"},
    key=("hashtag", "window_end"),
    split_by=(hash_partition_expr("window_end"),),
)

TOP_HASHTAGS = TableSpec(
    "top_hashtags",
    {"window_end": "string", "rank": "int", "hashtag": "string", "count": "bigint"},
    key=("window_end", "rank"),
    split_by=(descending_day_partition_expr("window_end"),),
)


def count_hashtags(messages: DataFrame) -> DataFrame:
    """Count each ``hashtag`` per arrival-time window, labelled with the window's end."""
    window_end = (
        interval_index(F.col("received_at"), WINDOW_SECONDS) + 1
    ) * WINDOW_SECONDS
    return (
        messages.select("received_at", F.explode(tokens()).alias("hashtag"))
        .filter(F.col("hashtag").startswith("#") & (F.col("hashtag") != "#"))
        .groupBy(format_epoch_seconds(window_end).alias("window_end"), "hashtag")
        .count()
    )


def follow_top_hashtags(
    store: Store, messages: DataFrame, every: str | None = None, top: int = 10
) -> list[StreamingQuery]:
    """Add each micro-batch to the hashtag counters, then re-rank the affected windows.

    Counts only increase, so a window never loses a rank and the upsert leaves no stale rows.
    """
    counter_table = store.table(HASHTAG_COUNTS)
    ranking_table = store.table(TOP_HASHTAGS)
    if is_fresh_start(store, TOP_HASHTAGS.name):
        counter_table.truncate()
        ranking_table.truncate()

    def upsert_batch(batch: DataFrame, load: Load) -> None:
        affected_windows = batch.select("window_end").distinct()
        candidate_counts = counter_table.add(batch, load).read_around(batch)
        counts = skew_join(
            candidate_counts, affected_windows, ["window_end"], "left_semi"
        )
        ranking_table.upsert(
            top_k_with_others(counts, "window_end", "hashtag", "count", top)
        )

    return [
        for_each_batch(
            messages, store, TOP_HASHTAGS.name, upsert_batch, every, count_hashtags
        )
    ]


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per five-minute window, plus a total for all other hashtags."""
    return replay_messages(follow_top_hashtags, spark, data_dir).read(TOP_HASHTAGS)
