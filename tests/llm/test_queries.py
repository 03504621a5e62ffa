"""Test the queries on the sample tables and on empty tables."""

from __future__ import annotations

import hashlib
import math
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from keyloom.llm import queries
from keyloom.llm.__main__ import main
from tests.llm.corpus import write_corpus
from tests.support import assert_rows, to_tuples

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
COMPONENT_SCHEMA = "component_id:bigint,kept:boolean"


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def column_by_id(data_dir, table, column):
    return dict(
        to_tuples(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "fold", "truth", "answer", "accuracy"),
    [
        (queries.document_quality, (4, 2), ("labels", "quality"), "predicted", 0.97),
        (queries.document_toxicity, (3, 1), ("labels", "toxic"), "predicted", 0.94),
        (queries.document_languages, (5, 0), ("documents", "lang"), "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, fold, truth, answer, accuracy):
    rows = to_tuples(
        query(spark, sample_dir).select("doc_id", "held_out", "score", answer)
    )
    labels, (modulus, remainder) = column_by_id(sample_dir, *truth), fold
    assert sorted(row[0] for row in rows) == sorted(
        column_by_id(sample_dir, "documents", "lang")
    )
    for doc_id, held_out, score, _ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        assert 0 <= score <= 1
    is_correct = [
        labels[key] == prediction
        for key, held_out, _, prediction in rows
        if held_out and key in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["document_shards", "--data", sample_dir, "--output", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        queries.document_shards(spark, sample_dir),
    )


def test_held_out_labels_are_excluded_from_training(spark):
    labels_df = spark.range(200).selectExpr("id AS doc_id", "1 AS toxic")
    expected = [
        (doc_id, 1)
        for doc_id in range(200)
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    assert_rows(queries.TOXICITY_FOLD.labels_outside(labels_df, "toxic"), expected)


def test_sample_packing_is_within_one_sequence_of_total_length_bound(spark, sample_dir):
    sequence_ids, lengths = zip(
        *to_tuples(
            queries.packed_documents(spark, sample_dir).select("sequence_id", "length")
        )
    )
    assert len(set(sequence_ids)) <= math.ceil(sum(lengths) / 2_048) + 1
