"""Encode unit vectors as binary codes with iterative quantisation (Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal components and rotated towards the vertices of
a binary hypercube, which balances the bits. Codes from several randomly initialised rotations are
concatenated, then split into substrings that each key one hash table (multi-index hashing; Norouzi
et al., 2012). The substring length and Hamming radius are calibrated on held-out vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

MAX_KEY_BITS = 30

_BITS_PER_ROTATION = 64
_ROTATION_STEPS = 15
_TRIAL_PAIRS = 4_000

# Cap the centre's norm: centring can arbitrarily widen the angle between neighbours close to it.
_MAX_CENTRE = 0.3


class Quantiser(NamedTuple):
    """A fitted quantiser: centre, per-bit projections, hash table layout and Hamming radius."""

    centre: np.ndarray
    projections: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return binary codes. Shorter vectors are zero-padded and longer ones summed in chunks."""
        dim = len(self.centre)
        padded = np.pad(unit_vectors, ((0, 0), (0, -unit_vectors.shape[1] % dim)))
        resized = padded.reshape(len(unit_vectors), padded.shape[1] // dim, dim).sum(
            axis=1
        )
        return (resized - self.centre) @ self.projections > 0

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one integer key per hash table."""
        bits = codes[:, : self.tables * self.key_bits]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero finite vectors to unit length without overflow."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to roughly unit length, using a power of two to avoid rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_quantiser(
    unit_vectors: np.ndarray, cosine: float, num_tables: int, recall: float
) -> Quantiser:
    """Fit on half the vectors and use the rest to select the longest keys that meet ``recall``.

    Recall is measured on pairs exactly at the ``cosine`` threshold. If even one-bit keys miss the
    target, the keys are empty and all vectors are candidates.
    """
    rng = np.random.default_rng(0)
    train = unit_vectors[::2]
    held_out = unit_vectors[1::2] if len(unit_vectors) > 1 else unit_vectors
    centre = train.mean(axis=0)
    centre /= max(1.0, np.linalg.norm(centre) / _MAX_CENTRE)
    centred = train - centre
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    num_rotations = math.ceil(num_tables * MAX_KEY_BITS / axes.shape[1])
    projections = np.hstack(
        [axes @ learn_rotation(centred @ axes, rng) for _ in range(num_rotations)]
    )
    base_quantiser = Quantiser(centre, projections, num_tables, MAX_KEY_BITS, radius=0)
    left_codes, right_codes = map(
        base_quantiser.codes, _generate_pairs_at_cosine(cosine, held_out, rng)
    )
    distances = (left_codes != right_codes).sum(axis=1)
    radius = int(distances.max() + 3 * distances.std())
    for key_bits in range(MAX_KEY_BITS, -1, -1):
        quantiser = base_quantiser._replace(key_bits=key_bits, radius=radius)
        if (quantiser.keys(left_codes != right_codes) == 0).any(
            axis=1
        ).mean() >= recall:
            break
    return quantiser


def _generate_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Generate pairs at the given cosine by rotating sampled vectors towards noisy samples."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _TRIAL_PAIRS))
    ]
    orthogonal = targets + 0.1 * normalize_vectors(rng.standard_normal(anchors.shape))
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
