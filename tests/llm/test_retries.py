"""Results are unchanged when every write task fails once after processing all of its rows."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter, SparkSession

from keyloom.llm import queries
from tests.llm.corpus import generate_prose, write_corpus
from tests.support import to_tuples

QUERIES = [
    queries.document_near_duplicates,
    queries.page_archive_round_trip,
    queries.packed_documents,
]


def results_with_retries(folder):
    """Return each query's rows and the retry count. Local mode only retries if configured to."""
    builder = SparkSession.builder.master("local[4,2]").config(
        "spark.ui.enabled", "false"
    )
    settings = {"spark.sql.shuffle.partitions": 4, "spark.log.level": "OFF"}
    with builder.config(map=settings).getOrCreate() as spark:
        retries = spark.sparkContext.accumulator(0)

        def fail_first_attempt(batches):
            yield from batches
            if not TaskContext.get().attemptNumber():
                raise ConnectionError("the first attempt is lost")
            retries.add(1)

        flaky_writer = property(
            lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
        )
        with mock.patch.object(type(spark.range(0)), "write", flaky_writer):
            return {
                query: to_tuples(query(spark, folder)) for query in QUERIES
            }, retries.value


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    originals = [generate_prose(rng, 300) for _ in range(10)]
    texts = list(
        enumerate(rng.choice(originals) + rng.choice(["", " More."]) for _ in range(40))
    )
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(key, text, "en", None, len(text)) for key, text in texts],
        pages=[(key, f"https://site.example/{key % 30}", text) for key, text in texts],
    )


@pytest.fixture(scope="module")
def retried(corpus):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results, retries = pool.submit(results_with_retries, corpus).result()
    assert retries > len(QUERIES)
    return results


@pytest.mark.parametrize("query", QUERIES[:2])
def test_retries_do_not_change_results(spark, corpus, retried, query):
    assert Counter(retried[query]) == Counter(to_tuples(query(spark, corpus)))


def test_retries_pack_each_chunk_once_without_gaps(spark, corpus, retried):
    rows = retried[queries.packed_documents]
    next_offset = Counter()
    expected = to_tuples(
        queries.packed_documents(spark, corpus).drop("sequence_id", "offset")
    )
    assert sorted(row[:-2] for row in rows) == sorted(expected)
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-2:]):
        assert (
            offset == next_offset[sequence_id]
            and offset + length <= queries.SEQUENCE_TOKENS
        )
        next_offset[sequence_id] += length
