"""Incrementally maintain the style distribution from a stream of performer writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.plans.music.edits import winning_writes
from keyloom.plans.music.styles import count_styles, style_mentions
from keyloom.plans.music.tables import PERFORMER_WRITES, PERFORMERS, STYLE_DISTRIBUTION
from keyloom.runtime import cached
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.versions import Load
from keyloom.streaming.landing import replay
from keyloom.streaming.sinks import for_each_batch, is_fresh_start

# Tracks the last applied write ID per name, so late-arriving writes cannot overwrite newer data.
APPLIED_WRITES = TableSpec(
    "applied_writes", {"name": "string", "applied": "bigint"}, key=("name",)
)

LIVE_DISTRIBUTION = STYLE_DISTRIBUTION.named("live_distribution_by_style")


def compute_distribution_deltas(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return a ``count`` delta of +1 per style in ``new_rows`` and -1 per style in ``old_rows``."""
    deltas = new_rows.withColumn("count", F.lit(1)).unionByName(
        old_rows.withColumn("count", F.lit(-1))
    )
    return style_mentions(deltas, "count")


def follow_style_distribution(
    store: Store, writes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert streamed writes into the performers table and incrementally update style counts.

    Each micro-batch reads and rewrites only the partitions containing its keys. While the stream
    is in use, it must be the only writer to the performers table.
    """
    performers = store.table(PERFORMERS)
    applied_writes = store.table(APPLIED_WRITES)
    distribution = store.table(LIVE_DISTRIBUTION)
    if is_fresh_start(store, LIVE_DISTRIBUTION.name):
        applied_writes.truncate()
        distribution.rebuild(count_styles(performers.read()))

    def process_batch(latest_writes: DataFrame, load: Load) -> None:
        last_applied = applied_writes.read_around(latest_writes).join(
            latest_writes, "name", "left_semi"
        )
        is_newer = F.coalesce(F.col("write_id") > F.col("applied"), F.lit(True))
        with cached(
            latest_writes.join(last_applied, "name", "left").filter(is_newer)
        ) as updates:
            old_rows = performers.read_around(updates).join(
                updates, "name", "left_semi"
            )
            # Each step reads data the next one overwrites, so this order makes retries safe.
            distribution.add(
                compute_distribution_deltas(old_rows, PERFORMERS.bind(updates)),
                load,
                drop_zeros=True,
            )
            performers.upsert(updates)
            applied_writes.upsert(updates.withColumn("applied", F.col("write_id")))

    return [
        for_each_batch(
            writes, store, LIVE_DISTRIBUTION.name, process_batch, every, winning_writes
        )
    ]


def stream_style_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pending writes as a stream and return the resulting style distribution."""
    store = replay(
        follow_style_distribution, spark, data_dir, PERFORMER_WRITES, "write_id"
    )
    return store.read(LIVE_DISTRIBUTION)
