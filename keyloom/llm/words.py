"""Split batches of texts into words, stored as ranges of one array instead of Python strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from keyloom.llm.arrays import (
    expand_ranges,
    hash_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_true_runs,
)

SPACE = ord(" ")

# Trailing padding so that hashing and sliding windows can safely read past the last word.
_PADDING = " " * 8


class Words(NamedTuple):
    """The words of a batch of texts, in order.

    Attributes:
        symbols: Case-folded bytes or code points of all texts. Non-word symbols are replaced with
            spaces, and a space precedes each text.
        starts: Start offset of each word in ``symbols``.
        ends: Exclusive end offset of each word in ``symbols``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each word."""
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word."""
        return hash_ranges(self.symbols, self.starts[indices], self.ends[indices])

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> list[bytes]:
        """Return the symbols of each selected word as raw bytes."""
        data = self.symbols.tobytes()
        itemsize = self.symbols.itemsize
        ranges = zip(
            (self.starts[indices] * itemsize).tolist(),
            (self.ends[indices] * itemsize).tolist(),
        )
        return [data[start:end] for start, end in ranges]

    def take(self, indices: np.ndarray | slice) -> Words:
        """Return the selected words as one text, separated by single spaces."""
        lengths = self.ends[indices] - self.starts[indices]
        space_offsets = lengths_to_offsets(lengths + 1)
        symbols = np.full(space_offsets[-1] + len(_PADDING), SPACE, self.symbols.dtype)
        starts = space_offsets[:-1] + 1
        symbols[expand_ranges(starts, lengths)] = self.symbols[
            expand_ranges(self.starts[indices], lengths)
        ]
        return Words(symbols, starts, space_offsets[1:], np.array([0, len(lengths)]))


def build_folding_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps separator bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


def split_byte_words(texts: Sequence[bytes], folding_table: bytes) -> Words:
    """Split texts into byte-level words using a table from :func:`build_folding_table`."""
    joined = b" ".join([b"", *texts, _PADDING.encode()]).translate(folding_table)
    return split(np.frombuffer(joined, np.uint8), _text_offsets(texts))


def split_letter_words(texts: Sequence[bytes]) -> Words:
    """Split texts into lowercased runs of letters in any script, stored as code points."""
    codes, bounds = code_points(texts)
    return split(fold_letters(codes), bounds)


def words_from_spellings(spellings: Iterable[bytes]) -> Words:
    """Build a single text from UTF-32 words, as returned by :meth:`Words.spellings`."""
    joined = " ".encode("utf-32-le").join(
        [b"", *spellings, _PADDING.encode("utf-32-le")]
    )
    symbols = np.frombuffer(joined, np.uint32)
    return split(symbols, np.array([0, len(symbols)]))


def split(symbols: np.ndarray, bounds: np.ndarray) -> Words:
    """Split ``symbols`` on spaces and group the words into texts delimited by ``bounds``."""
    starts, ends = find_true_runs(symbols != SPACE)
    return Words(symbols, starts, ends, np.searchsorted(starts, bounds))


def code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of UTF-8 texts, with a space before each text, and the text offsets."""
    decoded = [text.decode(errors="replace") for text in texts]
    joined = " ".join(["", *decoded, _PADDING])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), _text_offsets(decoded)


def alphabet_of(codes: np.ndarray) -> np.ndarray:
    """Return every character up to the maximum of ``codes``, to build code point lookup tables."""
    return np.arange(codes.max() + 1, dtype=np.uint32).view("U1")


def fold_letters(codes: np.ndarray) -> np.ndarray:
    """Lowercase all letters and replace every other code point with a space."""
    alphabet = alphabet_of(codes)
    table = np.where(np.strings.isalpha(alphabet), alphabet, " ")
    upper_indices = np.flatnonzero(np.strings.isupper(table))
    table[upper_indices] = [
        letter.lower()[0] for letter in table[upper_indices].tolist()
    ]
    return table.view(np.uint32).take(codes)


def _text_offsets(texts: Sequence[bytes | str]) -> np.ndarray:
    return lengths_to_offsets([len(text) + 1 for text in texts])
