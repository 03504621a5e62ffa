"""A stage's output is reused if and only if its input and upstream stages are unchanged."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keyloom.llm.stages import run_stages
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows

NON_EMPTY_STAGE = ("filled", lambda spark, docs, folder: docs.filter("text <> ''"))
UPPERCASE_STAGE = (
    "upper",
    lambda spark, docs, folder: docs.withColumn("text", F.upper("text")),
)


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, ""), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def outcomes(results):
    return [(result.rows, result.reused) for result in results]


def test_run_resumes_after_last_completed_stage(spark, store, folder):
    def failing_stage(spark, docs, folder):
        return docs.filter(F.assert_true(F.col("text") != "b", "stopped").isNull())

    with pytest.raises(PySparkException, match="stopped"):
        run_stages(store, [NON_EMPTY_STAGE, ("upper", failing_stage)], folder)
    results = run_stages(store, [NON_EMPTY_STAGE, UPPERCASE_STAGE], folder)
    assert outcomes(results) == [(3, True), (3, False)]
    assert_rows(spark.read.parquet(results[-1].path), [(1, "A"), (1, "A"), (None, "B")])
    assert outcomes(run_stages(store, [UPPERCASE_STAGE, NON_EMPTY_STAGE], folder)) == [
        (5, False),
        (3, False),
    ]


@pytest.mark.parametrize(("table", "rows"), [("documents", 4), ("labels", 3)])
def test_changed_input_is_reprocessed(spark, store, folder, table, rows):
    (first_result,) = run_stages(store, [NON_EMPTY_STAGE], folder, ["labels"])
    documents(spark, [(4, "c")]).write.parquet(f"{folder}/{table}.parquet", "append")
    assert outcomes(run_stages(store, [NON_EMPTY_STAGE], folder, ["labels"])) == [
        (rows, False)
    ]
    assert spark.read.parquet(first_result.path).count() == 3


def test_empty_table_preserves_columns_with_conflicting_names(spark, store, tmp_path):
    empty_df = with_conflicting_columns(documents(spark, []), "_metadata file")
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = run_stages(store, [NON_EMPTY_STAGE, UPPERCASE_STAGE], str(tmp_path))
    assert outcomes(results) == [(0, False), (0, False)]
    assert spark.read.parquet(results[-1].path).columns == empty_df.columns
