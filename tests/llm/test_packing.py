"""Test token ids against the reference tokenizer, and packing validity, efficiency and bounds."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm.bin_packing import best_fit_decreasing, lower_bound
from keyloom.llm.packing import assemble_sequences, pack_pieces
from keyloom.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, to_tuples


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def optimal_bin_count(lengths, capacity, free_capacities=()):
    if not lengths:
        return len(free_capacities)
    first, *rest = lengths
    candidates = [
        (*free_capacities[:n], free_capacity - first, *free_capacities[n + 1 :])
        for n, free_capacity in enumerate((*free_capacities, capacity))
        if free_capacity >= first
    ]
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def count_valid_sequences(pieces_df, capacity):
    sequence_lengths = defaultdict(int)
    for seq_id, offset, length in sorted(
        to_tuples(pieces_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[seq_id] and offset + length <= capacity
        sequence_lengths[seq_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    characters = "aZé.,!'s1 \n\t\0Σİ中😀=|\u0301\u0338\u00a0\u2003"
    fragments = [*characters, "  ", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    actual = Encoder(tokenizer_path(name)).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 50_000),
        *(generate_prose(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "y")]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "piece pieces ids"),
        Encoder(),
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row part offset sequence_id"), 64, 300
    ).pieces
    sequences = {
        seq_id: ids for seq_id, ids, _ in to_tuples(assemble_sequences(packed_df))
    }
    assert len(sequences) == count_valid_sequences(packed_df, 64)

    placements = to_tuples(
        packed_df.select("doc_id", "piece", "start", "sequence_id", "offset", "length")
    )
    actual = [
        (
            *piece_metadata,
            np.frombuffer(sequences[seq_id], "<u4")[offset : offset + length].tolist(),
        )
        for *piece_metadata, seq_id, offset, length in placements
    ]
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, start // 64, start, ids[start : start + 64])
            for doc_id, ids in encoded_docs
            for start in range(0, len(ids), 64)
        ],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 25).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bins = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [40] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > math.ceil(sum(lengths) / 100)


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 12, 9, 10]), 20).tolist() == [1, 0, 1, 1]


def test_exchanges_reduce_sequence_count_and_certificates_cover_all_sequences(spark):
    rng = random.Random(3)
    pieces_df = create_df(
        spark, "id int, length int", [(n, rng.randint(18, 55)) for n in range(2_000)]
    )
    baseline, repacked = (
        pack_pieces(pieces_df, 100, 100, exchanges) for exchanges in (0, 3)
    )
    certificates = to_tuples(repacked.certificates)
    assert_rows(repacked.pieces.select("id", "length"), pieces_df)
    assert all(bound <= num_sequences for _, num_sequences, bound in certificates)
    total_sequences = sum(num_sequences for _, num_sequences, _ in certificates)
    assert (
        total_sequences
        == count_valid_sequences(repacked.pieces, 100)
        < count_valid_sequences(baseline.pieces, 100)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="length must be from 1 to 10"):
        pack_pieces(create_df(spark, "length int", [(length,)]), 10)
