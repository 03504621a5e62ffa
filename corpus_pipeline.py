"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages
except the last preserve their input columns.

Null or empty text is never flagged as toxic, duplicate or contaminated. It passes through unchanged
and is packed as a single end token. The second stage deduplicates identical rows. Rows with a null
id are filtered and packed as usual, but are excluded from duplicate detection. Empty input produces
empty output.

:func:`run` returns the packing plan. To write the sequences' token ids, persist each stage's output
and resume after an interruption, use :func:`prepare` or
``spark-submit corpus_pipeline.py --data <folder> --store <folder>``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.packing import assemble_sequences, pack_pieces
from keyloom.llm.queries import (
    DECISION_THRESHOLD,
    SEQUENCE_TOKENS,
    TOXICITY_FOLD,
    packing_plan,
    read_table,
)
from keyloom.llm.secret_scan import findings_by_rule, fit_secrets, redact_secrets
from keyloom.llm.stages import StageResult, run_stages
from keyloom.llm.text_duplicates import drop_near_duplicates
from keyloom.llm.tokens import Encoder, tokenize_into_pieces
from keyloom.llm.toxicity import fit_toxicity, score_toxicity
from keyloom.runtime import materialize
from keyloom.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop documents scoring 0.7 or higher."""
    labels = TOXICITY_FOLD.labels_outside(read_table(spark, sf_dir, "labels"), "toxic")
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    scored_df = score_toxicity(_nest_rows(docs), model)
    return scored_df.filter(F.col("score") < DECISION_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    flagged_df = find_contamination(
        _nest_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed."""
    redacted_df = redact_secrets(_nest_rows(docs), fit_secrets(findings_by_rule(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build sequences of up to 2,048 tokens, with their token ``ids`` and chunk ``offsets``."""
    chunks_df = tokenize_into_pieces(docs, Encoder(), SEQUENCE_TOKENS)
    return assemble_sequences(pack_pieces(chunks_df, SEQUENCE_TOKENS).pieces)


def prepare(store: Store, sf_dir: str) -> list[StageResult]:
    """Persist each stage's output and the assembled sequences, skipping completed stages."""
    stages = [*STAGES[:-1], ("sequences", fill_sequences)]
    return run_stages(store, stages, sf_dir, side_tables=("labels", "benchmark"))


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--store", required=True, help="a folder for results; reuse it to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("keyloom corpus pipeline").getOrCreate()
    for name, path, row_count, reused in prepare(Store(spark, args.store), args.data):
        print(name, row_count, "reused" if reused else "written", path, sep="\t")


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators can't overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
