"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, giving each shard the next free slot in its permutation. This distributes slots evenly,
and adding or removing a shard moves little more than that shard's share of the rows.

The table depends only on the shard names. Rows are assigned with a hash and a broadcast join, with
no shuffle and no Python on the executors.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.names import unique_column_name

# The table is broadcast, so its size is capped. Use 100 slots per shard to balance within 1%.
MAX_SLOTS = 1 << 21
DEFAULT_SLOTS = 65_537


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names that remain stable when the count changes."""
    return [f"shard-{index:05d}" for index in range(count)]


def assign_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot, ignoring order and duplicates in ``shards``."""
    names = sorted(set(shards))
    if not 0 < len(names) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need at least one shard, a slot for each and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"{slots} is not prime, so a shard's preferences would miss some slots"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(name, _slot_preferences(name, slots)) for name in names]
    )
    for name, preferences in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def build_slot_table(
    spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the lookup table that maps each ``slot`` to its ``shard``."""
    shard_by_slot = F.from_json(
        F.lit(json.dumps(assign_slots(shards, slots))), "array<string>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The key is hashed as a string, so its numeric type does not matter. Rows with equal keys share
    a shard, and null keys are treated as empty strings. No other column is read.
    """
    slot_col = unique_column_name("slot", df)
    key_hash = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))
    with_slots = df.withColumn(
        slot_col, F.pmod(key_hash, F.lit(slots)).cast("int")
    ).drop("slot", "shard")
    slot_table = F.broadcast(build_slot_table(df.sparkSession, shards, slots))
    return with_slots.join(slot_table, F.col(slot_col) == F.col("slot")).drop(slot_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Spark splits large shards."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_preferences(name: str, slots: int) -> Iterator[int]:
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % slots
    stride = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
