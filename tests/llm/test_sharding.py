"""The lookup table is balanced and stable, and shard assignment needs no shuffle or Python UDF."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from keyloom.llm.sharding import assign_shards, assign_slots, shard_names, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    lookup_table = assign_slots(shard_names(100))
    assert set(Counter(lookup_table).values()) == {655, 656}
    assert lookup_table == assign_slots(shard_names(100)[::-1] * 2)


def test_adding_shard_causes_near_minimal_slot_reassignment():
    before = assign_slots(shard_names(20))
    after = assign_slots(shard_names(21))
    assert sum(old != new for old, new in zip(before, after)) < 1.15 * len(after) / 21


@pytest.mark.parametrize(
    ("count", "slots"), [(0, 7), (8, 7), (1, 1), (2, 9), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_count(count, slots):
    with pytest.raises(ValueError):
        assign_slots(shard_names(count), slots)


@pytest.mark.parametrize("key", [0, 1], ids=["doc_id", "text"])
def test_shard_assignment_matches_reference_lookup(spark, key):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "y"),
        *((-n, "z") for n in range(200)),
    ]
    lookup_table = assign_slots(shard_names(5), 101)
    expected = []
    for row in rows:
        digest = xxhash.xxh64_digest(
            ("" if row[key] is None else str(row[key])).encode(), seed=42
        )
        slot = int.from_bytes(digest, "big", signed=True) % 101
        expected.append((*row, slot, lookup_table[slot]))
    docs = with_conflicting_columns(documents(spark, rows), "slot shard")
    assert_rows(
        assign_shards(docs, shard_names(5), docs.columns[key], slots=101), expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_shard_assignment_uses_broadcast_join(spark):
    plan = get_physical_plan(
        assign_shards(spark.range(9), shard_names(3), "id", slots=101)
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("partitioning", "Python", "Arrow", "RDD")
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(spark.range(300), shard_names(3), "id", slots=101)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
    assert_rows(spark.read.parquet(str(tmp_path / "out")), sharded_df)
