"""Test that Wu-Manber search finds the same matches as a brute-force sliding-window search."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.words import Words, build_folding_table, split_byte_words
from keyloom.llm.wu_manber import compile_patterns
from keyloom.runtime import SHUFFLE_PARTITIONS_CONF, setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, create_df, count_spark_jobs, get_physical_plan

COLUMNS = ["doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


def brute_force_contamination(docs, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tuple(tokens[i : i + window]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        tokens, matched_ids = tokenize(text), set()
        hits = [False] * len(tokens)
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(tokens) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(tokens[i : i + length])):
                    hits[i : i + length], matched_ids = [
                        True
                    ] * length, matched_ids | ids
        runs = [
            list(run)
            for is_hit, run in itertools.groupby(range(len(tokens)), hits.__getitem__)
            if is_hit
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(tokens), sum(hits), spans, item_ids, any(hits) and 20 * sum(
            hits
        ) >= len(tokens)


def assert_matches_brute_force(spark, docs, items, window=13, **options):
    docs_df = with_conflicting_columns(
        documents(spark, docs), "n_hit hit_spans item_ids item_id contaminated"
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["benchmark"], items), "doc_id"
    )
    result_df = find_contamination(docs_df.coalesce(2), benchmark_df, window, **options)
    assert_rows(
        result_df.select(COLUMNS), list(brute_force_contamination(docs, items, window))
    )


@pytest.mark.parametrize(
    ("window", "max_index_bytes"), [(13, 1 << 20), (4, 1 << 20), (6, 150)]
)
def test_matches_brute_force_on_random_texts_with_small_vocabulary(
    spark, window, max_index_bytes
):
    rng = random.Random(window)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" \n_,")
            for _ in range(length)
        )

    items = [
        (n, generate_text(length))
        for n, length in enumerate([0, 3, 4, 5, 7, 12, 13, 14, 30, 40, 20], 1)
    ]
    docs = [
        (
            n,
            generate_text(rng.randrange(300))
            + rng.choice(items)[1][n % 9 :]
            + generate_text(n % 4),
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, docs, items, window, max_index_bytes=max_index_bytes
    )


def test_matches_brute_force_on_edge_case_documents_and_items(spark):
    items = [
        (10, "x"),
        (9, "X!"),
        (9, "x"),
        (None, "123"),
        (2, None),
        (3, "..."),
        (4, "one two"),
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, "two"),
        (3, "x"),
        (8, "One-TWO one two"),
    ]
    assert_matches_brute_force(spark, docs, items)
    assert_matches_brute_force(spark, docs, [])
    assert_matches_brute_force(spark, [], items)


def test_threshold_boundary_and_match_at_end_of_long_text(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    docs = [(count, "pad " * count + passage) for count in (247, 248, 700_000)]
    assert_matches_brute_force(spark, docs, [(1, passage)])


def test_search_skips_most_words(monkeypatch):
    rng = random.Random(1)
    folding_table = build_folding_table(rb"\s")
    hash_counts = []
    item, text = (
        split_byte_words([" ".join(words(rng, n)).encode()], folding_table)
        for n in (100, 50_000)
    )
    patterns = compile_patterns(np.arange(100), item.hashes(), np.arange(88), 13)
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda self, indices: hash_counts.append(len(indices))
        or original_hashes(self, indices),
    )
    assert len(patterns.search(text, {})) == 0 and sum(hash_counts) < 50_000 / 3


def test_corpus_is_not_shuffled(spark):
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, "a b")])
    assert "Exchange" not in get_physical_plan(
        find_contamination(documents(spark, [(1, "a b")]), benchmark_df)
    )


@pytest.mark.usefixtures("many_partitions")
def test_small_benchmark_does_not_trigger_job_per_shuffle_partition(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], [(n, f"item {n}") for n in range(20)]
    )
    with setting(spark, SHUFFLE_PARTITIONS_CONF, "60"):
        assert (
            0
            < count_spark_jobs(spark, lambda: find_contamination(docs_df, benchmark_df))
            < 10
        )
