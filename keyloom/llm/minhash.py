"""Shingle sets, MinHash signatures and sequential Bayesian candidate pruning.

Two signatures match at each position with probability equal to the Jaccard similarity of their
sets. After each batch of positions, the running match count gives a posterior for that similarity,
and pairs too unlikely to reach the threshold are pruned (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from keyloom.llm.arrays import GOLDEN_RATIO_64, hash_windows, mix64
from keyloom.llm.words import build_folding_table, split_byte_words

SIGNATURE_SIZE = 256
BATCH_SIZE = 32

# Words are delimited by ASCII whitespace.
_FOLDING_TABLE = build_folding_table(rb"[\x20\x09-\x0D]")

# Multiplying by an odd number permutes 32-bit values.
_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_SIZE + 1)).astype(np.uint32) | np.uint32(1)
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative bound for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: Words per shingle. A shorter text with at least one word is a single shingle.
        miss_probability: Maximum false-negative probability for a pair exactly at the threshold,
            split evenly between banding and pruning. More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0 and self.band_width):
            raise ValueError(f"no banding of {SIGNATURE_SIZE} hashes achieves {self}")

    @cached_property
    def band_width(self) -> int:
        """The largest LSH band width that meets the false-negative bound at the threshold."""

        def miss_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (SIGNATURE_SIZE // width)

        widths = range(1, SIGNATURE_SIZE + 1)
        return max(
            (w for w in widths if miss_rate(w) <= self.miss_probability / 2), default=0
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid pruning."""
        prefix_lengths = range(BATCH_SIZE, SIGNATURE_SIZE + 1, BATCH_SIZE)
        # The posterior is bounded by (1 - threshold) times the probability of this few matches.
        cutoff = (
            self.miss_probability / 2 / len(prefix_lengths) * (1 - self.percent / 100)
        )
        return [
            next(
                matches
                for matches in range(n + 1)
                if self.posterior(matches, n) >= cutoff
            )
            for n in prefix_lengths
        ]

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold), given the observed matches and a uniform prior.

        The posterior is a beta distribution, whose upper tail equals this binomial lower tail.
        """
        p, trials = self.percent / 100, num_compared + 1
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(num_matches + 1)
        )
        return sum(terms)

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingles of each full text as sorted 64-bit hashes."""
        words = split_byte_words(texts, _FOLDING_TABLE)
        width = self.shingle_words
        hashes = words.hashes()
        shingles, sets = hash_windows(hashes, width), []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count >= width:
                text_shingles = np.sort(shingles[start : start + count - width + 1])
                sets.append(
                    text_shingles[
                        np.append(True, text_shingles[1:] != text_shingles[:-1])
                    ]
                )
            else:
                sets.append(hash_windows(hashes[start : start + count], max(count, 1)))
        return sets

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        width = self.band_width
        num_bands = SIGNATURE_SIZE // self.band_width
        keys = np.zeros((len(signatures), num_bands), np.uint64)
        for offset in range(width):
            keys = mix64(
                keys * GOLDEN_RATIO_64
                + signatures[:, offset : width * num_bands : width]
            )
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates for ``row`` that remain after pruning on each signature batch."""
        matches = np.zeros(len(candidates), np.int64)
        for batch_index, min_matches in enumerate(self.least_agreements):
            if not len(candidates):
                break
            batch = signatures[
                :, batch_index * BATCH_SIZE : (batch_index + 1) * BATCH_SIZE
            ]
            matches += (batch[candidates] == batch[row]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def holds(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (overlap > 0) & (100 * overlap >= self.percent * (total_size - overlap))


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute each set's MinHash signature: its minimum value under each permutation."""
    signatures = np.full(
        (len(shingle_sets), SIGNATURE_SIZE), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        hashes = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = hashes[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures
