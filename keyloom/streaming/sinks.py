"""Streaming sinks that keep their checkpoints in the target store.

Pass a ``trigger_interval`` such as ``"5 seconds"`` to any sink for a long-running query. Without
one, the query processes the available data and stops, which suits scheduled jobs.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyloom.operators import Transform, unchanged
from keyloom.runtime import (
    SHUFFLE_PARTITIONS_CONF,
    cached,
    get_fixed_partition_count,
    setting,
)
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.table import Combine
from keyloom.sources.versions import Load

# A query copies the session config on startup, so queries must be started one at a time.
_START_LOCK = threading.Lock()

# RocksDB keeps streaming state on the executors' local disks instead of the JVM heap.
_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def is_fresh_start(store: Store, name: str) -> bool:
    """Return whether the stream ``name`` has no checkpoint to resume from."""
    return not store.folder.exists(f"_checkpoints/{name}")


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, Load], object],
    trigger_interval: str | None = None,
    keep: Transform | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of new or updated rows and a ``Load`` identifying it.

    If the handler reads its batch more than once, pass a ``keep`` transform that selects the data
    it needs. The handler then receives the cached result.

    After a restart, an unfinished batch is retried with the same ``Load``. ``handler`` must
    therefore be idempotent, or pass the ``Load`` to the target table as an idempotency key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(keep(batch_df)) if keep else nullcontext(batch_df) as df:
            handler(df, Load(name, batch_id))

    return _start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        name,
        trigger_interval,
    )


def add_to_counter_table(
    stream_df: DataFrame,
    store: Store,
    spec: TableSpec,
    trigger_interval: str | None = None,
    to_counts: Transform = unchanged,
    combine: Combine | None = None,
) -> StreamingQuery:
    """Apply ``to_counts`` to each micro-batch and add the result to a counter table exactly once.

    The table is truncated if there is no checkpoint. ``combine`` replaces addition for values such
    as sketches. The table holds all the required state, so late and out-of-order rows are always
    counted.
    """
    table = store.table(spec)
    if is_fresh_start(store, spec.name):
        table.truncate()

    def add_batch(batch_df: DataFrame, load: Load) -> None:
        if table.has_applied(load):
            # Force evaluation: Spark commits streaming state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        elif combine:
            table.accumulate(to_counts(batch_df), combine, load)
        else:
            table.add(to_counts(batch_df), load)

    return for_each_batch(stream_df, store, spec.name, add_batch, trigger_interval)


def append_to_folder(
    stream_df: DataFrame, store: Store, name: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append every row exactly once to the Parquet folder ``name`` in the store."""
    writer = stream_df.writeStream.format("parquet").options(**store.options)
    return _start(
        writer.option("path", store.folder.path(name)), store, name, trigger_interval
    )


def _start(
    writer: DataStreamWriter, store: Store, name: str, trigger_interval: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with (
        _START_LOCK,
        setting(
            store.spark,
            SHUFFLE_PARTITIONS_CONF,
            str(get_fixed_partition_count(store.spark)),
        ),
        setting(
            store.spark,
            "spark.sql.streaming.stateStore.providerClass",
            _STATE_STORE_PROVIDER,
        ),
        setting(store.spark, _CHANGELOG_CHECKPOINTING_CONF, "true"),
    ):
        return triggered_writer.option(
            "checkpointLocation", store.folder.path(f"_checkpoints/{name}")
        ).start()
