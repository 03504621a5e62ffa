"""Test the pipeline on a corpus with known cases per stage. Insults and secrets are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise

import pytest

import corpus_pipeline
from keyloom.llm.queries import packing_plan, read_table
from keyloom.llm.tokens import ID_BYTES
from keyloom.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, to_tuples

RNG = random.Random(1)
PASSAGE = generate_prose(RNG, 30)
ORIGINAL = generate_prose(RNG, 200)
INTRODUCTION = generate_prose(RNG, 20)

CLEAN = {n: generate_prose(RNG, 40) for n in range(60)}
EDGE_CASES = {
    **dict(enumerate(EDGE_CASE_TEXTS[:-1], 100)),
    110: None,
    None: "no id",
    111: generate_prose(RNG, 100_000),
}
TOXIC = {
    n: f"{generate_prose(RNG, 20)} drozgut {generate_prose(RNG, 20)}"
    for n in range(200, 230)
}
DUPLICATES = {301: ORIGINAL.upper(), 302: f"{ORIGINAL} And more."}
CONTAMINATED = {400: f"{generate_prose(RNG, 100)} {PASSAGE}"}
RETAINED = {
    **CLEAN,
    **EDGE_CASES,
    300: ORIGINAL,
    401: f"{generate_prose(RNG, 900)} {PASSAGE}",
}
LEAKING, MASKED = (
    {500: f"{INTRODUCTION} password={value}"}
    for value in ("hunter2hunter2", "[SECRET]")
)


def make_document_rows(*groups):
    return [
        (doc_id, text, "en", None, len(text or ""))
        for group in groups
        for doc_id, text in group.items()
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=make_document_rows(
            RETAINED, {0: CLEAN[0]}, TOXIC, DUPLICATES, CONTAMINATED, LEAKING
        ),
        labels=[(doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
        + [(None, None, None)],
        benchmark=[(1, PASSAGE), (2, None)],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_each_stage_affects_only_target_rows_and_preserves_columns(spark, corpus):
    conflicting_columns = (
        "score row kept contaminated n_words secrets offset _Result _kept _found _bits"
    )
    docs_df = with_conflicting_columns(
        read_table(spark, corpus, "documents"), conflicting_columns
    )
    expected_by_stage = [
        make_document_rows(RETAINED, {0: CLEAN[0]}, DUPLICATES, CONTAMINATED, LEAKING),
        make_document_rows(RETAINED, CONTAMINATED, LEAKING),
        make_document_rows(RETAINED, LEAKING),
        make_document_rows(RETAINED, MASKED),
    ]
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        assert_rows(
            docs_df,
            [
                (*row, *["clash"] * len(conflicting_columns.split()))
                for row in expected_rows
            ],
        )


def test_run_packs_exactly_the_retained_documents(spark, corpus):
    expected_df = packing_plan(documents(spark, {**RETAINED, **MASKED}.items()))
    placement_columns = ("sequence_id", "offset")
    assert_rows(
        corpus_pipeline.run(spark, corpus).drop(*placement_columns),
        expected_df.drop(*placement_columns),
    )


def test_cli_writes_token_ids_of_retained_documents(spark, corpus, tmp_path, capsys):
    corpus_pipeline.main(["--data", corpus, "--store", str(tmp_path)])
    *_, secrets_summary, sequences_summary = (
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert secrets_summary[:3] == [
        "secrets",
        str(len(RETAINED) + len(MASKED)),
        "written",
    ]
    pieces = []
    for _, ids, offsets in to_tuples(spark.read.parquet(sequences_summary[-1])):
        assert len(ids) <= 2_048 * ID_BYTES
        for start, end in pairwise([*offsets, len(ids) // ID_BYTES]):
            pieces.append(
                (end - start, zlib.crc32(ids[start * ID_BYTES : end * ID_BYTES]))
            )
    expected_df = packing_plan(documents(spark, {**RETAINED, **MASKED}.items()))
    assert_rows(expected_df.select("length", "ids_crc32"), pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)), [])
