"""A small character-level convolutional network in NumPy (Kim, 2014; Zhang et al., 2015).

The input is a value with its left and right context. Each character is embedded together with its
character class and segment. A convolution over the whole sequence is followed by global max
pooling, and one hidden layer maps the pooled features and the value's length to a margin (logit).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import RDD

from keyloom.llm.training import sigmoid
from keyloom.runtime import cached

WIDTH, EMBEDDING, FILTERS, HIDDEN = 5, 16, 48, 24

# All non-ASCII characters map to the last character ID.
_VOCAB_SIZE = 129
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
)
_CHAR_CLASS_IDS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(code) in chars), 0)
        for code in range(_VOCAB_SIZE)
    ]
)
_PADDING, _BEFORE, _VALUE, _AFTER = range(4)

_POSITIONS_PER_BATCH = 1 << 16
_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4

# Weights are averaged across tasks after each training round.
_TRAINING_ROUNDS = 8

# Weights are summed in fixed point so that the result does not depend on the reduction order.
_FIXED_POINT_UNIT = 2.0**-36

_WEIGHT_SHAPES = (
    (_VOCAB_SIZE, EMBEDDING),
    (len(_CHAR_CLASSES) + 1, EMBEDDING),
    (_AFTER + 1, EMBEDDING),
    (EMBEDDING * WIDTH, FILTERS),
    (FILTERS + 2, HIDDEN),
    (HIDDEN,),
)


class Excerpt(NamedTuple):
    """A candidate value with its surrounding context."""

    before: str
    value: str
    after: str


# Excerpts and their boolean labels (True for the positive class).
Examples = tuple[list[Excerpt], np.ndarray]


class CharNetwork(NamedTuple):
    """Model weights: three embedding tables, convolution filters, and hidden and output layers."""

    symbols: np.ndarray
    classes: np.ndarray
    parts: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> CharNetwork:
        """Create a network with randomly initialised weights."""
        return cls(
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in _WEIGHT_SHAPES)
        )

    @classmethod
    def of(cls, weights: np.ndarray) -> CharNetwork:
        """Rebuild a network from the weight vector returned by :meth:`flat`."""
        layers = np.split(
            weights, np.cumsum([math.prod(shape) for shape in _WEIGHT_SHAPES[:-1]])
        )
        return cls(
            *(layer.reshape(shape) for layer, shape in zip(layers, _WEIGHT_SHAPES))
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def margins(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the margin of each excerpt, of any length, independent of the rest of the batch."""
        margins = np.empty(len(excerpts))
        for rows in _batch_by_length(excerpts):
            features, _ = self._pool([excerpts[row] for row in rows])
            margins[rows] = np.maximum(features @ self.hidden, 0) @ self.output
        return margins

    def gradients(self, excerpts: Sequence[Excerpt], labels: np.ndarray) -> CharNetwork:
        """Compute the gradient of the mean logistic loss with respect to every weight.

        Only each filter's argmax window contributes, so long excerpts need no extra memory.
        """
        features = np.empty((len(excerpts), FILTERS + 2))
        char_ids, segment_ids = max_windows = np.empty(
            (2, len(excerpts), FILTERS, WIDTH), np.uint8
        )
        for rows in _batch_by_length(excerpts):
            features[rows], max_windows[:, rows] = self._pool(
                [excerpts[row] for row in rows]
            )
        activations = np.maximum(features @ self.hidden, 0)

        grad_margin = (sigmoid(activations @ self.output) - labels) / len(labels)
        grad_activation = np.outer(grad_margin, self.output) * (activations > 0)
        grad_pooled = (grad_activation @ self.hidden[:FILTERS].T) * (
            features[:, :FILTERS] > 0
        )
        grad_filters = np.einsum(
            "nfwe,nf->fwe", self._embed(char_ids, segment_ids), grad_pooled
        )
        filters = self.filters.reshape(EMBEDDING, WIDTH, FILTERS).T
        mask = segment_ids != _PADDING
        grad_embedded = (grad_pooled[..., None, None] * filters)[mask].T.copy()

        def sum_embedding_grads(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(ids, grad, len(table)) for grad in grad_embedded]
            )

        return CharNetwork(
            sum_embedding_grads(self.symbols, char_ids[mask]),
            sum_embedding_grads(self.classes, _CHAR_CLASS_IDS[char_ids[mask]]),
            sum_embedding_grads(self.parts, segment_ids[mask]),
            grad_filters.T.reshape(self.filters.shape),
            features.T @ grad_activation,
            activations.T @ grad_margin,
        )

    def _pool(self, excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
        """Return excerpt features and the character and segment IDs of each argmax window."""
        encoded = _encode(excerpts)
        rows = np.arange(len(excerpts))[:, None]
        pooled = np.zeros((len(excerpts), FILTERS))
        max_windows = np.zeros((2, *pooled.shape, WIDTH), np.uint8)
        for start in range(0, encoded.shape[2] - WIDTH + 1, _POSITIONS_PER_BATCH):
            chunk = encoded[..., start : start + _POSITIONS_PER_BATCH + WIDTH - 1]
            responses = self._convolve(*chunk)
            max_positions = responses.argmax(axis=1)
            max_responses = responses[rows, max_positions, np.arange(FILTERS)]
            windows = sliding_window_view(chunk, WIDTH, axis=2)[:, rows, max_positions]
            max_windows = np.where(
                (max_responses > pooled)[..., None], windows, max_windows
            )
            pooled = np.maximum(pooled, max_responses)
        return _features(pooled, encoded[1]), max_windows

    def _embed(self, char_ids: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        embedded = (
            self.symbols[char_ids]
            + self.classes[_CHAR_CLASS_IDS[char_ids]]
            + self.parts[segment_ids]
        )
        embedded[segment_ids == _PADDING] = 0
        return embedded

    def _convolve(self, char_ids: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Apply the convolution filters to every window. Padding contributes zero."""
        embedded = self._embed(char_ids, segment_ids)
        windows = sliding_window_view(embedded, WIDTH, axis=1).reshape(
            -1, EMBEDDING * WIDTH
        )
        return (windows @ self.filters).reshape(len(char_ids), -1, FILTERS)


def train_network(shards: RDD[Examples], min_steps: int) -> CharNetwork:
    """Minimise the logistic loss with Adam on class-balanced batches.

    Each task trains on its whole shard, using at least ``min_steps`` batches. Weights and optimiser
    moments are averaged across tasks after each round (McMahan et al., 2017).
    """
    init_weights = CharNetwork.random(np.random.default_rng(0)).flat()
    state = np.stack(
        [init_weights, np.zeros_like(init_weights), np.zeros_like(init_weights)]
    )
    with cached(shards):
        num_shards = shards.count()
        for round_index in range(_TRAINING_ROUNDS):
            shard_states = shards.map(
                partial(_train_round, state, round_index, min_steps)
            )
            state = shard_states.treeReduce(np.add) * _FIXED_POINT_UNIT / num_shards
    return CharNetwork.of(state[0])


def balanced_batches(labels: np.ndarray, min_batches: int) -> np.ndarray:
    """Return at least ``min_batches`` class-balanced batches of indices that cover every row."""
    rng = np.random.default_rng(0)
    per_class = _BATCH // 2
    class_rows = np.flatnonzero(labels), np.flatnonzero(~labels)
    steps = max(min_batches, math.ceil(max(map(len, class_rows)) / per_class))
    return np.hstack(
        [np.resize(rng.permutation(rows), (steps, per_class)) for rows in class_rows]
    )


def _train_round(
    state: np.ndarray, leg: int, least_steps: int, shard: Examples
) -> np.ndarray:
    """Run round ``leg`` and return the weights, mean gradients and RMS gradients in fixed point."""
    excerpts, labels = shard
    batches = balanced_batches(labels, least_steps)
    steps = len(batches)
    weights = state[0].copy()
    moment1 = state[1].copy()
    moment2 = state[2] ** 2
    for i in range(
        steps * leg // _TRAINING_ROUNDS, steps * (leg + 1) // _TRAINING_ROUNDS
    ):
        rows, step = batches[i], i + 1
        gradients = CharNetwork.of(weights).gradients(
            [excerpts[row] for row in rows], labels[rows]
        )
        gradient = gradients.flat() + _WEIGHT_DECAY * weights
        step_size = (
            _LEARNING_RATE
            * (1 - i / steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
    return np.rint(
        np.stack([weights, moment1, np.sqrt(moment2)]) / _FIXED_POINT_UNIT
    ).astype(np.int64)


def _batch_by_length(excerpts: Sequence[Excerpt]) -> Iterator[np.ndarray]:
    """Yield batches of excerpt indices, bucketed by length to limit padding and memory use."""
    buckets = np.array(
        [(sum(map(len, excerpt)) + 2 * WIDTH).bit_length() for excerpt in excerpts]
    )
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        batch_size = max(_POSITIONS_PER_BATCH >> bucket, 1)
        yield from np.split(indices, range(batch_size, len(indices), batch_size))


def _encode(excerpts: Sequence[Excerpt]) -> np.ndarray:
    """Encode excerpts as character and segment IDs, padded by at least one filter width."""
    max_length = max(sum(map(len, excerpt)) for excerpt in excerpts)
    char_ids, segment_ids = encoded = np.zeros(
        (2, len(excerpts), max_length + WIDTH), np.uint8
    )
    for row, excerpt in enumerate(excerpts):
        codes = np.frombuffer("".join(excerpt).encode("utf-32-le"), np.uint32)
        char_ids[row, : len(codes)] = np.minimum(codes, _VOCAB_SIZE - 1)
        segment_ids[row, : len(codes)] = np.repeat(
            [_BEFORE, _VALUE, _AFTER], [*map(len, excerpt)]
        )
    return encoded


def _features(pooled: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    log_lengths = np.log2(np.clip((segment_ids == _VALUE).sum(axis=1), 1, 128) / 16)
    return np.column_stack([pooled, log_lengths, np.ones(len(pooled))])
