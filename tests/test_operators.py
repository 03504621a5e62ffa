"""Tests that skew-safe operators match their standard equivalents and distribute hot keys."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyloom import TableSpec
from keyloom.operators.joins import salted_join, with_group_total
from keyloom.operators.ranking import number_rows, rank_within, top_k_with_others
from keyloom.operators.series import consecutive_runs, find_gaps, with_lookback_columns
from keyloom.sources.buckets import BucketedTable
from tests.support import assert_rows, create_df, get_physical_plan, to_tuples

LABELS_SPEC = TableSpec("labels", {"k": "bigint", "label": "string"}, key=("k",))


@pytest.fixture
def skewed(spark, no_broadcast, many_partitions):
    """3,000 rows split evenly between key 0, null keys and other keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS k"
    return spark.range(3000).selectExpr(key_expr, "id")


@pytest.fixture
def ticks():
    """Two series with gaps, spanning negative and positive ticks."""
    rng = random.Random(3)
    return [
        (key, tick) for key in "ab" for tick in range(-90, 90) if rng.random() < 0.6
    ]


def largest_share(df):
    sizes = [size for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_is_balanced(spark, skewed, how):
    labels = [(0, "again"), (None, "null"), *((k, "x") for k in range(250))]
    right_df = create_df(spark, "k int, label string", labels)
    joined_df = salted_join(skewed, right_df, ["k"], how, hot_key_rows=10)
    assert_rows(joined_df, skewed.join(right_df, "k", how))
    assert largest_share(joined_df) < 0.25


def test_salted_join_distributes_duplicate_rows_of_hot_key(spark, skewed):
    left_df = skewed.select("k")
    right_df = spark.range(500).toDF("k")
    joined_df = salted_join(left_df, right_df, ["k"], "left", hot_key_rows=7)
    assert_rows(joined_df, left_df)
    assert largest_share(joined_df) < 0.2


def test_salted_join_preserves_columns_that_collide_with_internal_names(spark, skewed):
    names = ["_salt", "_Copies", "_key_hash", "_equal", "_portion", "a.b", "c`d"]
    left_df = skewed.select(
        "*", *((F.col("id") + n).alias(name) for n, name in enumerate(names))
    )
    right_df = spark.range(500).selectExpr("id AS k", "-id AS _salts")
    joined_df = salted_join(left_df, right_df, ["k"], hot_key_rows=10)
    expected_df = left_df.join(right_df, "k")
    assert joined_df.columns == expected_df.columns and sorted(
        joined_df.collect()
    ) == sorted(expected_df.collect())


def test_salted_join_rejects_full_join_to_avoid_duplicating_unmatched_rows(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["k"], "full")


def test_lookup_uses_bucketed_join_except_for_hot_keys(spark, skewed, tmp_path):
    labels_df = create_df(spark, LABELS_SPEC.schema, [(k, str(k)) for k in range(250)])
    table = BucketedTable(LABELS_SPEC, str(tmp_path / "labels"), buckets=8).write(
        labels_df
    )
    for entry in spark.catalog.listTables(pattern="labels_*"):
        spark.sql(f"DROP TABLE {entry.name}")
    joined_df = table.look_up(skewed, hot_key_rows=10)
    assert "Bucketed: true" in get_physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(labels_df, "k"))
    assert largest_share(joined_df) < 0.5


def test_group_totals_match_window_sum_and_are_balanced(skewed):
    df = skewed.dropna()
    totals_df = with_group_total(df, ["k"], "id", "total")
    assert_rows(
        totals_df, df.withColumn("total", F.sum("id").over(Window.partitionBy("k")))
    )
    assert largest_share(totals_df) < 0.25


def test_ranks_are_consecutive_across_partitions_of_skewed_group(skewed):
    ranked_df = rank_within(skewed, ["k"], [F.desc("id")])
    expected_rank = F.row_number().over(Window.partitionBy("k").orderBy(F.desc("id")))
    assert_rows(ranked_df, skewed.withColumn("rank", expected_rank))
    assert largest_share(ranked_df) < 1 / 3


def test_row_numbers_follow_partition_order(skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "number").select("id", "number")
    assert_rows(
        numbered_df,
        [(3000 - number, number) for number in range(1, 3001)],
        ordered=True,
    )
    assert largest_share(numbered_df) < 0.25


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    numbered_df = number_rows(skewed, [F.asc("k"), F.desc("id")], "number")
    before = to_tuples(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df.select("*"), before)


def test_top_k_remainder_row_is_separate_from_existing_others_label(spark):
    counts = [
        ("g", "Others", 5),
        ("g", "b", 3),
        ("g", "a", 3),
        ("g", "c", 1),
        ("h", "a", 2),
    ]
    df = create_df(spark, "kind string, label string, n bigint", counts)
    assert_rows(
        top_k_with_others(df, "kind", "label", "n", 2, always=["g", "absent"]),
        [
            *[("g", 1, "Others", 5), ("g", 2, "a", 3), ("g", 3, "Others", 4)],
            *[("h", 1, "a", 2), ("h", 3, "Others", 0), ("absent", 3, "Others", 0)],
        ],
    )


@pytest.mark.parametrize("block", [1, 4, 16])
def test_series_operators_are_independent_of_block_size(spark, ticks, block):
    df = create_df(spark, "key string, tick int, n int", [(*row, 1) for row in ticks])

    def build_rolling_count(window):
        return {"n": F.count("*").over(window.rangeBetween(-6, 0))}

    assert_rows(
        with_lookback_columns(df, "key", "tick", 6, build_rolling_count, block),
        [
            (key, tick, sum((key, tick - lag) in ticks for lag in range(7)))
            for key, tick in ticks
        ],
    )
    intervals = [
        (a[0], a[1], b[1]) for a, b in itertools.pairwise(ticks) if a[0] == b[0]
    ]
    assert_rows(
        find_gaps(df, "key", "tick", 2, block),
        [s for s in intervals if s[2] - s[1] > 2],
    )
    islands = itertools.groupby(
        enumerate(ticks), lambda row: (row[1][0], row[1][1] - row[0])
    )
    runs = [(key, [tick for _, (_, tick) in run]) for (key, _), run in islands]
    assert_rows(
        consecutive_runs(df, "key", "tick", {"n": F.sum}, block),
        [(key, run[0], run[-1], len(run)) for key, run in runs],
    )
