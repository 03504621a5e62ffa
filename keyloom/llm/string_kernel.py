"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a Nyström SVM built on it.

The kernel measures similarity by shared subsequences of ``ORDER`` characters. An occurrence's
weight is multiplied by ``DECAY`` for each skipped character, up to ``MAX_SKIPS``. The spaces around
a word count as characters, and the kernel is normalised to 1 for identical words.

The SVM is trained in the subspace spanned by a few landmark words (Williams and Seeger, 2001). Its
decision function, a weighted sum of kernels with those landmarks, is precomputed as one weight per
subsequence, so the cost of scoring a word is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from keyloom.llm.arrays import (
    equal_ranges,
    expand_ranges,
    mix64,
    lengths_to_segment_ids,
    split_by_size,
)
from keyloom.llm.words import Words

ORDER = 3
MAX_SKIPS = 2
DECAY = 0.8

# Character offsets for each skip pattern, relative to its first character.
_SKIP_PATTERNS = [
    (0, *rest) for rest in combinations(range(1, ORDER + MAX_SKIPS), ORDER - 1)
]

# Number of multiplicative hash bits used to map a subsequence to a feature slot.
_SLOT_BITS = 22
_MULTIPLIERS = mix64(np.arange(1, ORDER + 1)).astype(np.uint32) | np.uint32(1)

# Decision values are clipped at the negative margin, so all words beyond it rank equally.
MARGIN_FLOOR = -1.0

_PRODUCTS_PER_BATCH = 1 << 17
_NEWTON_STEPS = 30


class KernelFeatures(NamedTuple):
    """Sparse unit vectors for ``count`` words, as COO entries of (word, feature slot, value)."""

    count: int
    words: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def extract_kernel_features(words: Words) -> KernelFeatures:
    """Compute kernel feature vectors for words delimited by single spaces on both sides."""
    word_ids = lengths_to_segment_ids(words.lengths + 1)
    keys, weights = [], []
    for slots, within_word, weight in _iter_subsequences(words):
        keys.append(word_ids[within_word] << _SLOT_BITS | slots[within_word])
        weights.append(np.full(len(keys[-1]), weight))
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.bincount(inverse, np.concatenate(weights))
    word_ids, slots = np.divmod(unique_keys, 1 << _SLOT_BITS)
    norms = np.sqrt(np.bincount(word_ids, values**2))
    return KernelFeatures(len(words.starts), word_ids, slots, values / norms[word_ids])


def kernel_matrix(left: KernelFeatures, right: KernelFeatures) -> np.ndarray:
    """Compute pairwise kernel values between the words in ``left`` and ``right``."""
    order = np.argsort(right.slots)
    starts, sizes = equal_ranges(right.slots[order], left.slots)
    flat_matrix = np.zeros(left.count * right.count)
    for batch in split_by_size(sizes, _PRODUCTS_PER_BATCH):
        left_idx = batch.start + lengths_to_segment_ids(sizes[batch])
        right_idx = order[expand_ranges(starts[batch], sizes[batch])]
        products = left.values[left_idx] * right.values[right_idx]
        np.add.at(
            flat_matrix,
            left.words[left_idx] * right.count + right.words[right_idx],
            products,
        )
    return flat_matrix.reshape(left.count, right.count)


@dataclass(frozen=True)
class KernelSvm:
    """A trained SVM with one coefficient per landmark and a bias."""

    landmarks: KernelFeatures
    coefficients: np.ndarray
    bias: float

    def __reduce__(self) -> tuple:
        """Exclude the large cached weight table from pickling; each task rebuilds it."""
        return KernelSvm, (self.landmarks, self.coefficients, self.bias)

    @cached_property
    def _weights(self) -> np.ndarray:
        contributions = self.coefficients[self.landmarks.words] * self.landmarks.values
        weights = np.zeros(1 << _SLOT_BITS, np.float32)
        np.add.at(weights, self.landmarks.slots, contributions)
        return weights

    def margins(self, words: Words) -> np.ndarray:
        """Return decision values, floored at ``MARGIN_FLOOR``, for single-space-delimited words.

        Repeated subsequences can only increase a feature vector's norm. Ignoring that effect gives
        a cheap upper bound, so exact features are needed only where the bound exceeds the floor.
        """
        products, squares = np.zeros(
            (2, len(words.starts) + words.lengths.sum()), np.float32
        )
        for slots, within_word, weight in _iter_subsequences(words):
            masked_weights = within_word * np.float32(weight)
            products += self._weights.take(slots) * masked_weights
            squares += masked_weights * masked_weights
        products, squares = (
            np.add.reduceat(terms, words.starts - 1) for terms in (products, squares)
        )
        upper_bounds = (
            np.maximum(products, 0) / np.sqrt(np.maximum(squares, 1)) + self.bias
        )
        candidates = np.flatnonzero(upper_bounds > MARGIN_FLOOR)
        features = extract_kernel_features(words.take(candidates))
        margins = np.full(len(upper_bounds), MARGIN_FLOOR)
        values = np.bincount(
            features.words,
            self._weights[features.slots] * features.values,
            features.count,
        )
        margins[candidates] = np.maximum(values + self.bias, MARGIN_FLOOR)
        return margins


def train_svm(
    examples: Words, is_positive: np.ndarray, costs: np.ndarray, landmarks: Words
) -> KernelSvm:
    """Minimise the squared hinge loss, with per-example costs, over the span of the landmarks.

    The bias is fixed just beyond the negative margin, so words that resemble no landmark are
    classified as negative.
    """
    basis = extract_kernel_features(landmarks)
    bias = 1.25 * MARGIN_FLOOR
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(basis, basis))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernel_matrix(extract_kernel_features(examples), basis) @ whitening
    signs = np.where(is_positive, 1.0, -1.0)
    weights = np.zeros(features.shape[1])
    active = np.ones(len(signs), bool)
    for _ in range(_NEWTON_STEPS):
        rows = features[active]
        sqrt_costs = np.sqrt(costs[active])
        rows *= sqrt_costs[:, None]
        hessian = rows.T @ rows + np.eye(len(weights)) / 2
        weights = np.linalg.solve(
            hessian, rows.T @ (sqrt_costs * (signs[active] - bias))
        )
        previous_active = active
        active = signs * (features @ weights + bias) < 1
        if np.array_equal(previous_active, active):
            break
    return KernelSvm(basis, whitening @ weights, bias)


def _iter_subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each skip pattern's feature slots by start position, within-word mask and weight."""
    spans = words.lengths + 1
    count = spans.sum()
    remaining_chars = (
        (np.repeat(words.ends, spans) - np.arange(count)).clip(max=127).astype(np.int8)
    )
    symbol_hashes = (
        mix64(np.arange(words.symbols.max() + 1)).astype(np.uint32).take(words.symbols)
    )
    hash_terms = [symbol_hashes * multiplier for multiplier in _MULTIPLIERS]
    for pattern in _SKIP_PATTERNS:
        hashes = sum(
            terms[offset : offset + count] for terms, offset in zip(hash_terms, pattern)
        )
        num_skips = pattern[-1] + 1 - ORDER
        yield hashes >> np.uint32(32 - _SLOT_BITS), remaining_chars >= pattern[
            -1
        ], DECAY**num_skips
