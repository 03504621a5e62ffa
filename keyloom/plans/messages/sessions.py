"""Streaming sessionization of messages by user.

Spark's session windows emit a session only after it closes and shuffle all rows of a hot key to
one task. This module uses the sessions table as state, so open sessions can be read at any time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.instants import (
    MINUTE,
    epoch_seconds,
    interval_index,
    seconds,
    format_epoch_seconds,
)
from keyloom.operators.series import merge_spans
from keyloom.plans.messages.keywords import replay_messages, extract_keyword_tokens
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.versions import Load
from keyloom.streaming.sinks import for_each_batch, is_fresh_start

_HOUR_OF = "unix_date(CAST({0} AS DATE)) * 24L + hour({0})"

# Keyed and partitioned by end time to colocate the sessions that can still be extended.
SESSIONS = TableSpec(
    "user_sessions",
    {
        "user_id": "bigint",
        "start": "timestamp_ntz",
        "end": "timestamp_ntz",
        "deliveries": "bigint",
        "keywords": "bigint",
    },
    key=("end", "user_id"),
    split_by=(_HOUR_OF.format("`end`"),),
)


def bursts(deliveries: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate each user's deliveries into intervals of ``pause`` seconds.

    An interval cannot span two sessions, and even a very active user yields one row per interval.
    """
    return (
        deliveries.groupBy("user_id", interval_index(F.col("received_at"), pause))
        .agg(
            F.min("received_at").alias("start"),
            F.max("received_at").alias("end"),
            F.count("*").alias("deliveries"),
            F.sum("keywords").alias("keywords"),
        )
        .select(*SESSIONS.columns)
    )


def follow_sessions(
    store: Store,
    messages: DataFrame,
    every: str | None = None,
    pause_seconds: int = 5 * MINUTE,
) -> list[StreamingQuery]:
    """Update sessions incrementally. A gap longer than ``pause_seconds`` starts a new session."""
    table = store.table(SESSIONS)
    gap = seconds(pause_seconds)
    if is_fresh_start(store, SESSIONS.name):
        table.truncate()

    def merge_batch(batch: DataFrame, load: Load) -> None:
        cutoff = batch.agg((F.min("start") - gap).alias("since")).dropna()
        if not (
            row := cutoff.selectExpr(
                "CAST(since AS string)", _HOUR_OF.format("since")
            ).first()
        ):
            return
        since, first_hour = row
        recent_sessions = table.read_splits(lambda hour: int(hour) >= first_hour)
        reopened = recent_sessions.filter(
            F.col("end") >= F.lit(since).cast("timestamp_ntz")
        )
        spans = batch.unionByName(reopened)
        merged = merge_spans(
            spans, ["user_id"], gap, {"deliveries": F.sum, "keywords": F.sum}
        )
        table.apply_changes(removed=reopened, upserted=merged, load=load)

    deliveries = messages.dropna(subset="user_id").select(
        "user_id", "received_at", F.size(extract_keyword_tokens()).alias("keywords")
    )
    pre_aggregate = partial(bursts, pause=pause_seconds)
    return [
        for_each_batch(
            deliveries, store, SESSIONS.name, merge_batch, every, pre_aggregate
        )
    ]


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, including open ones, with delivery and keyword counts."""
    sessions = replay_messages(follow_sessions, spark, data_dir).read(SESSIONS)
    return sessions.select(
        "user_id",
        format_epoch_seconds(epoch_seconds(F.col("start"))).alias("started"),
        format_epoch_seconds(epoch_seconds(F.col("end"))).alias("ended"),
        "deliveries",
        "keywords",
    )
