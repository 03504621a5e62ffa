"""Test the array, join, sampling and graph helpers against reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.llm.frames import sparse_join, with_text_results
from keyloom.llm.linking import TILE_KEY, connected_components, tiles_between_groups
from keyloom.llm.training import balanced_sample, calibrate, sample_texts, sigmoid
from keyloom.llm.words import build_folding_table, split_byte_words, split_letter_words
from keyloom.runtime import SHUFFLE_PARTITIONS_CONF, setting
from tests.llm.corpus import documents, make_labelled_documents, min_id_per_component
from tests.support import (
    assert_rows,
    create_df,
    count_spark_jobs,
    get_physical_plan,
    to_tuples,
)

TEXTS = st.lists(st.text("abAB \n\0é😀中1", max_size=40), max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_byte_words_match_builtin_split_without_hash_collisions(texts):
    actual = split_byte_words(
        [text.encode() for text in texts], build_folding_table(rb"\s")
    )
    expected = [text.encode().lower().split() for text in texts]
    assert actual.spellings() == sum(expected, []) and actual.counts.tolist() == [
        *map(len, expected)
    ]
    pairs = set(zip(actual.spellings(), actual.hashes().tolist()))
    assert (
        len(pairs) == len(set(actual.spellings())) == len(set(actual.hashes().tolist()))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_letter_words_are_runs_of_unicode_letters(texts):
    runs = itertools.groupby(" ".join(texts).lower(), str.isalpha)
    expected = ["".join(run).encode("utf-32-le") for is_word, run in runs if is_word]
    assert split_letter_words([text.encode() for text in texts]).spellings() == expected


def test_batch_udf_receives_bounded_chunks_and_is_evaluated_once_when_filtered(spark):
    def get_chunk_sizes(texts):
        return [[sum(map(len, texts))] * len(texts)]

    docs_df = documents(spark, enumerate(["ten bytes."] * 50)).coalesce(1)
    result_df = with_text_results(
        docs_df, get_chunk_sizes, "size int", chunk_bytes=30
    ).filter("size > 0")
    assert {size for *_, size in to_tuples(result_df)} <= {10, 20, 30}
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    left_df = create_df(
        spark, "k bigint, v int", [(None, 0), *((k % 300 - 9, k) for k in range(900))]
    )
    right_df = create_df(
        spark, "k int, w string", [(k, str(k)) for k in range(-7, 400, 7)]
    )
    assert_rows(
        sparse_join(left_df, right_df, "k", how).select("k", "v"),
        left_df.join(right_df, "k", how).drop("w"),
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(f"text {n:03d}", int(n % 20 == 0)) for n in range(600)] + [
        ("unlabelled", None)
    ]
    docs_df, labels_df = make_labelled_documents(spark, rows)
    sample = sample_texts(docs_df, labels_df, max_rows=100, max_bytes=10**6)
    assert Counter(sample.labels) == {0: 70, 1: 30}
    assert sample == sample_texts(
        docs_df.repartition(5), labels_df.repartition(3), 100, 10**6
    )
    assert (
        sample_texts(docs_df, labels_df, 100, max_bytes=80).texts == sample.texts[:10]
    )


@pytest.mark.usefixtures("many_partitions")
def test_sampling_does_not_trigger_job_per_shuffle_partition(spark):
    docs_df, labels_df = make_labelled_documents(
        spark, [(f"text {n}", n % 2) for n in range(200)]
    )
    with setting(spark, SHUFFLE_PARTITIONS_CONF, "60"):
        assert (
            0
            < count_spark_jobs(
                spark, lambda: sample_texts(docs_df, labels_df, 200, 10**6)
            )
            < 30
        )


@pytest.mark.parametrize(
    ("max_rows", "max_bytes"), [(9, 10**6), (14, 10**6), (14, 100), (14, 125)]
)
def test_sample_with_duplicate_ids_and_texts_matches_reference(
    spark, max_rows, max_bytes
):
    docs_df = documents(
        spark,
        [(doc_id, f"text {doc_id + n:05d}") for doc_id in range(5) for n in range(8)],
    )
    labels_df = create_df(
        spark, "doc_id bigint, label string", [(doc_id, "en") for doc_id in range(5)]
    )
    sampled_df = docs_df.join(balanced_sample(labels_df, max_rows), "doc_id")
    sorted_rows = sampled_df.orderBy("turn", F.xxhash64("text")).collect()
    texts = list(dict.fromkeys(row.text.encode() for row in sorted_rows))
    expected = texts[: min(max_rows, max_bytes // len(texts[0]))]
    assert sample_texts(docs_df, labels_df, max_rows, max_bytes) == (
        expected,
        ["en"] * len(expected),
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    coefficients = calibrate(
        margins, rng.random(len(margins)) < sigmoid(3 * margins - 1)
    )
    assert coefficients == pytest.approx((3, -1), abs=0.1)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*itertools.pairwise(rng.sample(range(-50, 50), 100)), (7, 7)]
    edges += [(999, leaf) for leaf in range(200, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    expected = min_id_per_component(itertools.chain(*edges), edges)
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_tiles_cover_cross_group_pairs_once_and_skip_pairs_within_large_group(spark):
    groups = {node: min(node, 12) for node in range(212)}
    rows = [(1, node, group, 0.1) for node, group in groups.items()]
    members_df = create_df(
        spark, "hood bigint, node bigint, group bigint, load double", rows
    )
    tile_rows = sorted(
        to_tuples(tiles_between_groups(members_df).select(*TILE_KEY, "block", "node"))
    )
    pair_counts = Counter()
    for (_, low, high), tile in itertools.groupby(tile_rows, lambda row: row[:3]):
        pairs = itertools.combinations([row[3:] for row in tile], 2)
        pair_counts.update(
            frozenset((a[1], b[1])) for a, b in pairs if low == high or a[0] != b[0]
        )
    expected_pairs = [
        pair for pair in itertools.combinations(groups, 2) if min(pair) < 12
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs)) and len(
        tile_rows
    ) < 4 * len(rows)
