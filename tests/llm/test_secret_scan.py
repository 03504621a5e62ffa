"""Tests for secret scanning. All keys, passwords and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib

import numpy as np
import pytest
from keyloom.llm.char_network import Excerpt, CharNetwork, balanced_batches
from tests.llm.corpus import words
from tests.support import to_tuples

REFERENCE_RULES = [
    (
        "assign",
        r"(?ai)(?:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
FINDINGS_SCHEMA = "before string, value string, after string, label int"


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def random_non_secret(rng):
    first, second = words(rng, 2)
    ip_address = ".".join(str(rng.randrange(256)) for _ in range(4))
    return rng.choice(
        [
            ip_address,
            f"{first}{second}.{rng.randrange(99)}",
            f"555-{rng.randrange(1000, 9999)}",
        ]
    )


def test_batches_are_balanced_and_cover_all_rows():
    labels = np.arange(10_000) < 7
    batches = balanced_batches(labels, 200)
    assert (
        len(np.unique(batches)) == len(labels)
        and (labels[batches].mean(axis=1) == 0.5).all()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork.random(rng)
    labels = np.array([True, False])
    excerpts = [Excerpt("key: ", "a1B2c3", " é"), Excerpt("", "plain", "")]

    def compute_loss():
        return np.logaddexp(
            0, np.where(labels, -1, 1) * network.margins(excerpts)
        ).mean()

    for weights, gradient in zip(network, network.gradients(excerpts, labels)):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_margins_are_batch_independent_and_long_values_are_not_truncated():
    network = CharNetwork.random(np.random.default_rng(0))
    short = Excerpt("a", "bcdefg", "h")
    long, longer = (Excerpt("", "a" * 100_000 + suffix, "") for suffix in ("", "Z9+/"))
    margins = network.margins([short, Excerpt("a", "bcdefghijk", "h"), long, longer])
    assert (
        margins[0] == pytest.approx(network.margins([short])[0])
        and margins[2] != margins[3]
    )
