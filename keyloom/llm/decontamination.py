"""Detect benchmark contamination: corpus passages that also appear in a benchmark.

The benchmark's word n-grams are compiled into Wu-Manber tables and sent to the executors, so the
corpus is scanned in place without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.names import unique_column_name
from keyloom.llm.arrays import (
    equal_ranges,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_true_runs,
)
from keyloom.llm.frames import fetch_in_chunks, with_text_results
from keyloom.llm.words import build_folding_table, split_byte_words
from keyloom.llm.wu_manber import CompiledPatterns, compile_patterns, coverage_mask
from keyloom.runtime import checkpoint

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_FOLDING_TABLE = build_folding_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

BenchmarkItem = tuple[str | None, bytes]


class _WindowPatterns(NamedTuple):
    """Compiled n-grams of one length, and sorted (pattern, containing item) index pairs."""

    patterns: CompiledPatterns
    holders: np.ndarray


class _BenchmarkIndex(NamedTuple):
    item_ids: list[str | None]
    vocabulary: dict[bytes, int]
    by_length: list[_WindowPatterns]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a matching benchmark n-gram.

    Args:
        docs: The corpus. Matching ignores ASCII case and ASCII punctuation.
        benchmark: ``item_id`` and ``text``. An item shorter than ``window`` is a single n-gram,
            unless it has no words. Rows with the same ID count as one item. An item with a null ID
            produces hits but is omitted from ``item_ids``.
        window: Number of consecutive words that must match.
        percent: Minimum percentage of matched words for a text to be contaminated. At least one
            hit is always required.
        max_index_bytes: Maximum benchmark text a task holds at once, exceeded by at most one item.
            A larger benchmark is split into chunks, each needing its own pass over the corpus.

    Returns:
        ``docs`` with ``n_words``, ``hit_spans`` (maximal ranges of word indices, end exclusive),
        ``item_ids`` (strings in ascending order), ``n_hit`` and ``contaminated``.
    """
    matches_col = unique_column_name("found", docs)
    schema = f"n_words bigint, hit_spans {_SPANS_TYPE}, {matches_col} array<string>"
    annotated = docs.drop("hit_spans", "item_ids", "n_hit", "contaminated").withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(_chunk_benchmark(benchmark, max_index_bytes)):
        search = partial(_search, _index(items, window))
        previous = checkpoint(annotated) if chunk_index else annotated
        searched = with_text_results(previous, search, schema, F.col("hit_spans"))
        merged_ids = F.array_sort(
            F.array_compact(F.array_union("item_ids", matches_col))
        )
        annotated = searched.withColumn("item_ids", merged_ids).drop(matches_col)
    hit_count = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return annotated.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield distinct benchmark items in size-bounded chunks. Always yields at least one chunk."""
    df = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    df = df.filter(F.col("text").isNotNull())
    column_bytes = df.agg(*(F.sum(F.octet_length(name)) for name in df.columns)).first()
    items, chunk_bytes = [], 0
    for item_id, text in fetch_in_chunks(
        df.distinct(), sum(filter(None, column_bytes))
    ):
        if chunk_bytes >= max_bytes:
            yield items
            items, chunk_bytes = [], 0
        items.append((item_id, bytes(text)))
        chunk_bytes += len(text) + len(item_id or "")
    yield items


def _index(items: list[BenchmarkItem], window: int) -> _BenchmarkIndex:
    words = split_byte_words([text for _, text in items], _FOLDING_TABLE)
    vocabulary = {}
    token_ids = (
        vocabulary.setdefault(word, len(vocabulary)) for word in words.spellings()
    )
    tokens = np.fromiter(token_ids, np.int32)
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    by_length = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        counts = np.where(lengths == length, words.counts - length + 1, 0)
        starts = expand_ranges(words.offsets[:-1], counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(tokens, length)[starts]
        packed = ngrams.view(f"V{ngrams.itemsize * length}").ravel()
        _, first_indices, pattern_ids = np.unique(
            packed, return_index=True, return_inverse=True
        )
        postings = _distinct_pairs(pattern_ids, lengths_to_segment_ids(counts))
        by_length.append(
            _WindowPatterns(
                compile_patterns(tokens, hashes, starts[first_indices], length),
                postings,
            )
        )
    return _BenchmarkIndex([item_id for item_id, _ in items], vocabulary, by_length)


def _search(
    index: _BenchmarkIndex, texts: list[bytes], earlier: pa.ListArray
) -> list[object]:
    words = split_byte_words(texts, _FOLDING_TABLE)
    # Pad each text by one position so that spans from adjacent texts do not merge.
    text_offsets = words.offsets + np.arange(len(texts) + 1)
    previous_offsets = text_offsets[earlier.value_parent_indices().to_numpy()]
    starts, ends = (
        [field.to_numpy() + previous_offsets] for field in earlier.flatten().flatten()
    )
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for patterns, postings in index.by_length:
        match_starts, pattern_ids = patterns.search(words, index.vocabulary).T
        text_ids = np.searchsorted(words.offsets, match_starts, "right") - 1
        starts.append(match_starts + text_ids)
        ends.append(match_starts + text_ids + patterns.length)
        text_ids, pattern_ids = _distinct_pairs(text_ids, pattern_ids)
        posting_starts, counts = equal_ranges(postings[0], pattern_ids)
        text_item_pairs.append(
            _distinct_pairs(
                np.repeat(text_ids, counts),
                postings[1][expand_ranges(posting_starts, counts)],
            )
        )

    def group_by_text(text_ids: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    starts, ends = find_true_runs(
        coverage_mask(np.concatenate(starts), np.concatenate(ends), text_offsets[-1])
    )
    span_text_ids = np.searchsorted(text_offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets[span_text_ids], ends - text_offsets[span_text_ids]],
        ["start", "end"],
    )
    text_ids, item_indices = _distinct_pairs(*np.concatenate(text_item_pairs, axis=1))
    item_ids = pa.array([index.item_ids[i] for i in item_indices.tolist()], pa.string())
    return [
        words.counts,
        group_by_text(span_text_ids, spans),
        group_by_text(text_ids, item_ids),
    ]


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Deduplicate and sort pairs from two columns of 32-bit values, returning two columns."""
    return np.array(np.divmod(np.unique(first << 32 | second), 1 << 32))
