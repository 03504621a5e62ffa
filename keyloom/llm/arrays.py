"""Vectorized NumPy helpers for ragged arrays and hashing, used on whole batches within a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in input order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment with ``ufunc``. True counts as 1; empty segments get ``fill_value``."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    reduced = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return reduced


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that each total under ``limit``, excluding their last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct value, and each element's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[codes] = np.arange(len(values))
    return indices, codes


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def equal_ranges(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each value's run in a sorted array."""
    starts = np.searchsorted(sorted_array, values)
    return starts, np.searchsorted(sorted_array, values, "right") - starts


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each range. ``data`` must extend 8 bytes past every range's end."""
    unaligned = np.ndarray(data.nbytes - 7, "<u8", data, strides=(1,))
    sizes = (ends - starts) * data.itemsize
    starts = starts * data.itemsize

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (unaligned[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, sizes)
    long_ranges = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_ranges] - 1) // 8
    block_offsets = 8 * expand_ranges(np.ones_like(extra_blocks), extra_blocks)
    range_ids = np.repeat(long_ranges, extra_blocks)
    tail_hashes = hash_blocks(
        starts[range_ids] + block_offsets, sizes[range_ids] - block_offsets
    )
    hashes[long_ranges] += reduce_segments(
        np.add, tail_hashes, lengths_to_offsets(extra_blocks)
    )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values, indexed by its start."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def release_memory() -> None:
    """Return unused memory to the OS, since the process is reused for later steps.

    NumPy and Arrow allocate from different pools, so neither can reuse memory the other retains.
    PyArrow only releases memory from its current default pool.
    """
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()
