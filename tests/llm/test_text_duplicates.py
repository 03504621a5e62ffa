"""Near-duplicate clusters match a brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from keyloom.llm import text_duplicates
from keyloom.llm.minhash import (
    BATCH_SIZE,
    SIGNATURE_SIZE,
    SimilarityConfig,
    compute_signatures,
)
from keyloom.llm.text_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    min_id_per_component,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, to_tuples


def brute_force_duplicates(rows, percent):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    pairs = itertools.combinations(candidates, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= percent * len(x | y)
    ]
    min_ids = min_id_per_component((doc_id for doc_id, _ in shingled_docs), edges)
    return [
        (doc_id, len(shingle_set), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    ]


def generate_near_duplicates(rng, length, count, max_changes):
    """Yield copies of one text, each with up to ``max_changes`` words replaced."""
    base = words(rng, length)
    for _ in range(count):
        changed = dict.fromkeys(rng.sample(range(length), rng.randint(0, max_changes)))
        yield " ".join(
            f"x{rng.randrange(3)}" if i in changed else w for i, w in enumerate(base)
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("percent", "block_documents"), [(85, 1_000), (80, 6)])
def test_large_clusters_chains_and_singletons_match_brute_force(
    spark, percent, block_documents
):
    rng = random.Random(percent)
    chain_words = words(rng, 400)
    texts = [
        *generate_near_duplicates(rng, 120, 150, 4),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)),
    ]
    texts += [
        text for _ in range(30) for text in generate_near_duplicates(rng, 80, 3, 2)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(percent), block_documents
    )
    assert_rows(actual_df, brute_force_duplicates(rows, percent))


def test_edge_cases_and_exact_threshold_match_brute_force(spark):
    tokens = [f"w{n}" for n in range(104)]
    long_text = " ".join(words(random.Random(1), 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b c d",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [" ".join(tokens), " ".join(tokens[:89]), " ".join(tokens[16:])]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (16, "é"),
        (18, "x"),
        (None, "x"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "node keys digest kept component_id n_shingles"
    )
    assert_rows(
        near_duplicates(docs, SimilarityConfig(85)), brute_force_duplicates(rows, 85)
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept n")
        .select("kept", "*")
        .toDF(*"first doc_id text kept n".split())
    )
    assert deduplicated_df.columns == ["first", "doc_id", "text", "kept", "n"]
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


@pytest.fixture
def tiled(monkeypatch):
    """Record the ids of the documents replicated into tiles, as one set per run."""

    def record_tiles(members):
        runs.append(
            {doc_id for (doc_id,) in to_tuples(original(members).select("doc_id"))}
        )
        return original(members)

    runs = []
    original = text_duplicates.tiles_between_groups
    monkeypatch.setattr(text_duplicates, "tiles_between_groups", record_tiles)
    return runs


def test_large_near_duplicate_cluster_needs_no_cross_block_tiles(spark, tiled):
    base = " ".join(words(random.Random(2), 100))
    docs = documents(spark, [(n, f"{base} {n}") for n in range(1_500)])
    assert {row[2] for row in to_tuples(near_duplicates(docs, block_documents=50))} == {
        0
    }
    assert tiled == [set()]


def test_documents_that_only_share_a_passage_need_no_tiles(spark, tiled):
    passage = " ".join(words(random.Random(3), 100))
    texts = [" ".join([passage, *(f"w{n}x{i}" for i in range(30))]) for n in range(400)]
    rows = [*enumerate(texts), *((1_000 + n, f"{texts[n]} more") for n in range(10))]
    actual_df = near_duplicates(documents(spark, rows), block_documents=4)
    assert_rows(actual_df, brute_force_duplicates(rows, 80))
    assert tiled[0] and {doc_id % 1_000 for doc_id in tiled[0]} <= set(range(10))


def test_skewed_doc_id_is_split_across_blocks(spark, monkeypatch):
    def confirm_with_size_limit(similarity, tile):
        if len(tile) > 100:
            raise MemoryError(f"a task got {len(tile)} texts")
        return original(similarity, tile)

    original = text_duplicates._confirm
    rng = random.Random(4)
    monkeypatch.setattr(text_duplicates, "_confirm", confirm_with_size_limit)
    texts = [" ".join(words(rng, 60)) for _ in range(300)]
    rows = [
        *((7, text) for text in texts),
        (3, f"{texts[0]} more"),
        (9, f"{texts[1]} more"),
    ]
    assert_rows(
        near_duplicates(documents(spark, rows), block_documents=20),
        brute_force_duplicates(rows, 80),
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_false_negative_rate_at_threshold_is_within_bound(percent):
    similarity = SimilarityConfig(percent)
    threshold = percent / 100
    batch_pmf = [
        math.comb(BATCH_SIZE, k) * threshold**k * (1 - threshold) ** (BATCH_SIZE - k)
        for k in range(BATCH_SIZE + 1)
    ]
    survival_probs = np.ones(1)
    for min_matches in similarity.least_agreements:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    lsh_miss_prob = (1 - threshold**similarity.band_width) ** (
        SIGNATURE_SIZE // similarity.band_width
    )
    assert 1 - survival_probs.sum() + lsh_miss_prob <= similarity.miss_probability


def test_signatures_estimate_similarity_and_prune_dissimilar_pairs():
    hashes = np.random.default_rng(0).integers(0, 2**64, 2_000, np.uint64)
    signatures = compute_signatures(
        [hashes[start : start + 1_000] for start in (0, 50, 333)]
    )
    assert (signatures[1:] == signatures[0]).mean(axis=1) == pytest.approx(
        [0.905, 0.5], abs=0.07
    )
    assert SimilarityConfig().survivors(signatures, 0, np.array([1, 2])).tolist() == [1]
