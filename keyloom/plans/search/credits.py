"""Suggest performers for album credits that have no exact name match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.arrays import as_set
from keyloom.functions.text import word_terms
from keyloom.operators.joins import skew_join
from keyloom.operators.sets import supersets
from keyloom.plans.music.discography import count_albums_by_credit
from keyloom.plans.music.tables import ALBUMS, PERFORMERS
from keyloom.runtime import run_concurrently, materialize
from keyloom.sources.store import Store


def suggest_names(credits: DataFrame, performers: DataFrame) -> DataFrame:
    """Add the match count (``candidates``) and best match (``best_name``) to each ``credit``.

    A name matches if it contains all terms of the credit, ignoring case and order. The best match
    has the fewest terms. Credits and names are deduplicated by term set to avoid redundant
    comparisons.
    """
    names_by_terms = performers.groupBy(_term_set("name").alias("name_terms")).agg(
        F.count("*").alias("names"), F.min("name").alias("name")
    )
    tokenized_credits, tokenized_names = run_concurrently(
        credits.sparkSession,
        lambda: materialize(credits.withColumn("terms", _term_set("credit"))),
        lambda: materialize(names_by_terms),
    )
    matches = (
        supersets(tokenized_credits, "terms", tokenized_names, "name_terms")
        .groupBy("terms")
        .agg(
            F.sum("names").alias("candidates"),
            F.min_by("name", F.struct(F.size("name_terms"), "name")).alias("best_name"),
        )
    )
    return (
        skew_join(tokenized_credits, matches, ["terms"], "left")
        .drop("terms")
        .fillna({"candidates": 0})
    )


def _term_set(column: str) -> Column:
    return as_set(F.transform(word_terms(F.col(column)), lambda term: F.lower(term)))


def search_unmatched_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return album credits with no exact name match, each with its most likely performer."""
    store = Store(spark, data_dir)
    performers = store.read(PERFORMERS)
    unmatched = count_albums_by_credit(store.read(ALBUMS), "credit").join(
        performers, F.col("credit") == F.col("name"), "left_anti"
    )
    return suggest_names(unmatched, performers)
