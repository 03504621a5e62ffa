"""Keyword counters, incremented exactly once per batch by streaming jobs and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.instants import (
    MINUTE,
    from_epoch_seconds,
    interval_index,
    format_epoch_seconds,
)
from keyloom.plans.messages.keywords import (
    MESSAGES,
    keyword_occurrences,
    descending_day_partition_expr,
    replay_messages,
    extract_keyword_tokens,
)
from keyloom.runtime import repartition_small_input
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.versions import Load
from keyloom.streaming.landing import await_all, read_text_landing
from keyloom.streaming.sinks import add_to_counter_table, append_to_folder

INTERVAL_SECONDS = 5

KEYWORD_COUNTS = TableSpec(
    "keyword_counts",
    {"keyword": "string", "interval": "string", "count": "bigint"},
    key=("keyword", "interval"),
    descending=("interval",),
    split_by=("keyword", descending_day_partition_expr("interval")),
)

DEDUPLICATED_COUNTS = KEYWORD_COUNTS.named("keyword_counts_without_repeats")

MINUTE_COUNTS = TableSpec(
    "keyword_counts_by_minute",
    {"keyword": "string", "minute": "string", "count": "bigint", "loads": "int"},
    key=("keyword", "minute"),
    descending=("minute",),
    split_by=("keyword", descending_day_partition_expr("minute")),
)

CAPTURED_FOLDER = "captured_messages"

# Arrival times (UTC) at which the archive is split into separate loads.
ARCHIVE_CUTOFFS = ("2014-12-31 23:00:00", "2015-01-01 01:00:00")


def count_by_arrival(messages: DataFrame, length: int = INTERVAL_SECONDS) -> DataFrame:
    """Count keyword occurrences per arrival-time interval, labelled with the interval's end."""
    end = (interval_index(F.col("received_at"), length) + 1) * length
    counts = (
        keyword_occurrences(messages).groupBy("keyword", end.alias("interval")).count()
    )
    return counts.withColumn("interval", format_epoch_seconds(F.col("interval")))


def follow_keyword_counts(
    store: Store,
    messages: DataFrame,
    every: str | None = None,
    seconds: int = INTERVAL_SECONDS,
) -> list[StreamingQuery]:
    """Add each delivery's keywords to the counters for its arrival-time interval.

    The counter table is the only state, so a late-arriving file still updates the right interval.
    """
    count_keywords = partial(count_by_arrival, length=seconds)
    texts = messages.select("received_at", "text")
    return [add_to_counter_table(texts, store, KEYWORD_COUNTS, every, count_keywords)]


def follow_first_deliveries(
    store: Store, messages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Count keywords in each message's first delivery, ignoring duplicates however late they are.

    The state store keeps the first and last batch timestamps for every message ID, and a message
    is new while the two are equal. Deduplicating with an aggregation lets Spark combine the
    deliveries of each ID before the shuffle.
    """
    # Keep only the keyword tokens of each text to limit state size.
    delivery = F.struct(
        "received_at", F.array_join(extract_keyword_tokens(), " ").alias("text")
    )
    first_deliveries = (
        messages.select(
            "message_id",
            delivery.alias("delivery"),
            F.current_timestamp().alias("batch"),
        )
        .groupBy("message_id")
        .agg(
            F.min("delivery").alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )

    def count_new(batch: DataFrame) -> DataFrame:
        return count_by_arrival(batch.filter("is_new").select("first.*"))

    return [
        add_to_counter_table(
            first_deliveries, store, DEDUPLICATED_COUNTS, every, count_new
        )
    ]


def capture_messages(
    store: Store, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Timestamp and archive raw messages from a landing folder (one per line) and count keywords.

    The counting query reads from the archive, so counters and archive always agree on timestamps.
    """
    arrival = from_epoch_seconds(
        F.unix_micros(F.current_timestamp()).cast("decimal(20)") / 10**6
    )
    timestamped = (
        read_text_landing(store.spark, folder)
        .select("value", arrival)
        .toDF("text", "received_at")
    )
    archive_query = append_to_folder(timestamped, store, CAPTURED_FOLDER, every)
    if not every:
        await_all([archive_query])
    reader = store.spark.readStream.schema(timestamped.schema).options(**store.options)
    archive_stream = reader.parquet(store.folder.path(CAPTURED_FOLDER))
    return [archive_query, *follow_keyword_counts(store, archive_stream, every)]


def backfill_keyword_counts(
    store: Store, since: str | None = None, until: str | None = None
) -> DataFrame:
    """Backfill counters per event-time minute from archived messages received in a UTC time range.

    The range identifies the load, so rerunning it is idempotent. ``until`` is exclusive.
    """
    since, until = (
        bound and str(datetime.fromisoformat(bound)) for bound in (since, until)
    )
    messages = store.read(MESSAGES).dropna(subset="ts")
    if since:
        messages = messages.filter(
            F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
        )
    if until:
        messages = messages.filter(
            F.col("received_at") < F.lit(until).cast("timestamp_ntz")
        )
    counts = (
        keyword_occurrences(repartition_small_input(messages))
        .groupBy("keyword", interval_index(F.col("ts"), MINUTE).alias("minute"))
        .count()
        .withColumns(
            {
                "minute": format_epoch_seconds(F.col("minute") * MINUTE),
                "loads": F.lit(1),
            }
        )
    )
    return (
        store.table(MINUTE_COUNTS)
        .create()
        .add(counts, Load(f"{since} to {until}"))
        .read()
    )


def upsert_counter(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Backfill the archive in loads split at ``cuts`` and return counts per keyword and minute."""
    store = Store.scratch(spark, data_dir)
    store.table(MINUTE_COUNTS).truncate()
    for since, until in pairwise([None, *cuts, None]):
        backfill_keyword_counts(store, since, until)
    return store.read(MINUTE_COUNTS)


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count love, hate, joy and sadness per five-second arrival-time interval."""
    return replay_messages(follow_keyword_counts, spark, data_dir).read(KEYWORD_COUNTS)


def stream_resume_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword counts with messages deduplicated across stream restarts."""
    return replay_messages(follow_first_deliveries, spark, data_dir).read(
        DEDUPLICATED_COUNTS
    )
