"""Word-level multi-pattern matching using the Wu-Manber algorithm (1994).

The block of words at the end of the search window determines the shift distance. When the shift is
zero, the block's hash selects a bucket of patterns, the hash of the window's first word filters
that bucket, and a word-by-word comparison verifies each match. Skipped words are never hashed.
The scan is vectorized: many windows advance at once, each over its own segment of the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from keyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    equal_ranges,
    expand_ranges,
    mix64,
    split_by_size,
)
from keyloom.llm.words import Words

BLOCK_WORDS = 3

# Number of words in the segment scanned by each search window.
_SEGMENT_WORDS = 256
_SLOTS_PER_BLOCK = 16
_MAX_SLOTS = 1 << 24
_COMPARISONS_PER_BATCH = 100_000


class CompiledPatterns(NamedTuple):
    """Precomputed search tables for distinct patterns of the same length.

    Attributes:
        length: Number of words in each pattern.
        tokens: Token ID sequence containing all patterns.
        starts: Start offset of each pattern in ``tokens``.
        shifts: Shift table, indexed by the hash of a window's last block.
        bucket_keys: Sorted hashes of each pattern's last block and first word.
        bucket_patterns: Pattern index for each bucket key.
    """

    length: int
    tokens: np.ndarray
    starts: np.ndarray
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray

    def search(self, words: Words, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return a (start word index, pattern index) row per match. Matches never span texts."""
        window_starts, suffix_hashes = self._stops(words)
        bucket_starts, bucket_sizes = equal_ranges(
            self.bucket_keys, suffix_hashes + words.hashes(window_starts)
        )
        text_ends = words.offsets[
            np.searchsorted(words.offsets, window_starts, "right")
        ]
        is_candidate = (bucket_sizes > 0) & (window_starts + self.length <= text_ends)
        window_starts = window_starts[is_candidate]
        bucket_starts = bucket_starts[is_candidate]
        bucket_sizes = bucket_sizes[is_candidate]

        word_indices = np.flatnonzero(
            coverage_mask(window_starts, window_starts + self.length, len(words.starts))
        )
        tokens = np.empty(len(words.starts), np.int32)
        tokens[word_indices] = [
            vocabulary.get(word, -1) for word in words.spellings(word_indices)
        ]
        offsets = np.arange(self.length)
        matches = [np.empty((0, 2), np.int64)]
        for batch in split_by_size(bucket_sizes, _COMPARISONS_PER_BATCH):
            positions = np.repeat(window_starts[batch], bucket_sizes[batch])
            pattern_ids = self.bucket_patterns[
                expand_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_equal = (
                tokens[positions[:, None] + offsets]
                == self.tokens[self.starts[pattern_ids, None] + offsets]
            )
            matches.append(
                np.column_stack([positions, pattern_ids])[is_equal.all(axis=1)]
            )
        return np.concatenate(matches)

    def _stops(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and suffix block hash of every window with a zero shift."""
        num_words = len(words.starts)
        block_size = _block_words(self.length)
        window_ends = np.arange(self.length - 1, num_words, _SEGMENT_WORDS)
        limits = np.minimum(window_ends + _SEGMENT_WORDS, num_words)
        candidate_ends = [np.empty(0, np.int64)]
        suffix_hashes = [np.empty(0, np.uint64)]
        while len(window_ends):
            hashes = _block_hashes(words.hashes, window_ends, block_size)
            shifts = self.shifts[hashes % np.uint64(len(self.shifts))]
            candidate_ends.append(window_ends[shifts == 0])
            suffix_hashes.append(hashes[shifts == 0])
            window_ends = window_ends + np.maximum(shifts, 1)
            window_ends, limits = (
                window_ends[window_ends < limits],
                limits[window_ends < limits],
            )
        return np.concatenate(candidate_ends) - (self.length - 1), np.concatenate(
            suffix_hashes
        )


def compile_patterns(
    tokens: np.ndarray, hashes: np.ndarray, starts: np.ndarray, length: int
) -> CompiledPatterns:
    """Compile the ``length``-word patterns at ``starts`` from per-word token IDs and hashes."""
    block_size = _block_words(length)
    max_shift = min(length - block_size + 1, np.iinfo(np.uint8).max)
    num_slots = min(_SLOTS_PER_BLOCK * len(starts) * max_shift, _MAX_SLOTS)
    shifts = np.full(num_slots, max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        block_hashes = _block_hashes(
            hashes.take, starts + length - 1 - shift, block_size
        )
        shifts[block_hashes % np.uint64(num_slots)] = shift
    keys = _block_hashes(hashes.take, starts + length - 1, block_size) + hashes[starts]
    order = np.argsort(keys)
    return CompiledPatterns(
        length,
        tokens,
        starts.astype(np.int32),
        shifts,
        keys[order],
        order.astype(np.int32),
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _block_words(length: int) -> int:
    return min(BLOCK_WORDS, (length + 1) // 2)


def _block_hashes(
    get_hashes: Callable[[np.ndarray], np.ndarray],
    block_ends: np.ndarray,
    block_size: int,
) -> np.ndarray:
    positions = block_ends - np.arange(block_size)[:, None]
    combined = np.zeros(len(block_ends), np.uint64)
    for hashes in get_hashes(positions.ravel()).reshape(positions.shape):
        combined = combined * GOLDEN_RATIO_64 + hashes
    return mix64(combined)
