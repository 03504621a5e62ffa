"""Run each operator with production settings on a directory of ``<table>.parquet`` files.

The classifiers train on a subset of the documents and flag the rest as ``held_out``, so their
output can also be used to evaluate them on unseen text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.language import fit_language_model, identify_languages
from keyloom.llm.minhash import SimilarityConfig
from keyloom.llm.packing import pack_pieces
from keyloom.llm.quality import fit_quality, score_quality, with_statistics
from keyloom.llm.sharding import assign_shards, shard_names
from keyloom.llm.text_duplicates import near_duplicates
from keyloom.llm.tokens import Encoder, tokenize_into_pieces
from keyloom.llm.toxicity import fit_toxicity, score_toxicity
from keyloom.llm.vector_duplicates import near_duplicate_vectors
from keyloom.llm.warc import WarcArchive
from keyloom.runtime import materialize, scratch_path

DECISION_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2_048
SHARDS = 256


class Fold(NamedTuple):
    """A holdout fold: documents whose string id satisfies ``crc32(id) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a boolean column for fold membership. Null ids are never held out."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")

    def labels_outside(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` as ``label`` for training rows outside the fold."""
        return df.filter(~self.holds()).select(
            "doc_id", F.col(label_col).alias("label")
        )


QUALITY_FOLD = Fold(4, 2)
LANGUAGE_FOLD = Fold(5, 0)
TOXICITY_FOLD = Fold(3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"))
    labels = QUALITY_FOLD.labels_outside(
        read_table(spark, data_dir, "labels"), "quality"
    )
    return _select_predictions(
        score_quality(doc_stats, fit_quality(doc_stats, labels)), QUALITY_FOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at a cosine threshold of 0.93."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs, LANGUAGE_FOLD.labels_outside(docs, "lang"))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", LANGUAGE_FOLD.holds(), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a lookup table slot and one of 256 shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return assign_shards(docs, shard_names(SHARDS))


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back through its index."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive(scratch_path(spark, "archive")).write(pages)
    return archive.read(archive.captures_of(pages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and assign each a position in a 2,048-token sequence."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = TOXICITY_FOLD.labels_outside(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), TOXICITY_FOLD
    )


def packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the placement of each piece of ``docs``, with token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(docs, Encoder(tokenizer_path), SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).pieces


def _select_predictions(scored: DataFrame, fold: Fold) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", fold.holds(), "score", predicted)
