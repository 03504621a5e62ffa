"""Test that pipeline stages do not leak memory in processes reused by later stages."""

from __future__ import annotations

import multiprocessing
import random
import resource
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np

from keyloom.llm.tokens import Encoder
from keyloom.llm.toxicity import train_toxicity
from keyloom.llm.training import TextSample
from tests.llm.corpus import generate_prose


def resident_bytes_after_each_encoder():
    rng, rss_samples = random.Random(1), []
    texts = [generate_prose(rng, 1_000).encode() for _ in range(60)]
    for _ in range(8):
        assert sum(1 for _ in Encoder().encode(texts)) == len(texts)
        rss_samples.append(
            int(Path("/proc/self/statm").read_text().split()[1])
            * resource.getpagesize()
        )
    return rss_samples


def test_worker_memory_does_not_grow_with_each_encoder():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        rss_samples = pool.submit(resident_bytes_after_each_encoder).result()
    assert np.median(np.diff(rss_samples)) < 1 << 20


def test_trained_toxicity_model_does_not_retain_weight_table():
    # The insult is made up for the test.
    sample = TextSample(
        [b"you drozgut", b"what a drozgut", b"you there", b"what a day"], [1, 1, 0, 0]
    )
    tracemalloc.start()
    try:
        model = train_toxicity(sample, landmarks=8, cost=10.0)
        bytes_with_model, _ = tracemalloc.get_traced_memory()
        del model
        assert bytes_with_model - tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
