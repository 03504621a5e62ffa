"""Sky condition labels, which are denormalized onto every reading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import skew_join, with_group_total
from keyloom.plans.weather.tables import (
    READINGS,
    SKY_LABELS,
    STATION,
    STATIONS,
    station_countries,
)
from keyloom.sources.records import create_literal_df
from keyloom.sources.store import Store

# Default labels for a new store, keyed by sky cover code. An okta is an eighth of the sky.
STANDARD_LABELS = {
    0: "None, SKC or CLR",
    1: "One okta - 1/10 or less but not zero",
    2: "Two oktas - 2/10 - 3/10, or FEW",
    3: "Three oktas - 4/10",
    4: "Four oktas - 5/10, or SCT",
    5: "Five oktas - 6/10",
    6: "Six oktas - 7/10 - 8/10",
    7: "Seven oktas - 9/10 or more but not 10/10, or BKN",
    8: "Eight oktas - 10/10, or OVC",
    9: "Sky obscured, or cloud amount cannot be estimated",
    10: "Partial obscuration 11: Thin scattered",
    12: "Scattered",
    13: "Dark scattered",
    14: "Thin broken 15: Broken",
    16: "Dark broken 17: Thin overcast 18: Overcast",
    19: "Dark overcast",
}


def with_sky_label(
    df: DataFrame, labels: DataFrame, output_col: str = "sky_condition_text"
) -> DataFrame:
    """Add the label for each row's ``sky_condition``, or null if the code is not in ``labels``."""
    return skew_join(
        df, labels.toDF("sky_condition", output_col), ["sky_condition"], "left"
    )


def build_label_lookup(spark: SparkSession, labels: Mapping[int, str]) -> DataFrame:
    """Build a lookup DataFrame from a code-to-label mapping."""
    return create_literal_df(spark, SKY_LABELS.columns, labels.items())


def create_sky_labels(store: Store) -> None:
    """Create the sky label table with the standard labels if it does not exist."""
    table = store.table(SKY_LABELS)
    if not table.exists():
        table.rebuild(build_label_lookup(store.spark, STANDARD_LABELS))


def backfill_sky_labels(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the lookup table, then backfill readings that have a stale label.

    Returns:
        Every reading's key, code and new label, and whether that label ``changed``.
    """
    table = store.table(READINGS)
    old_label = F.col("sky_condition_text").alias("old")
    existing = table.read().select(*READINGS.key, "sky_condition", old_label)
    relabelled = with_sky_label(
        existing, store.table(SKY_LABELS).upsert(updates).read()
    ).select(
        *READINGS.key,
        "sky_condition",
        "sky_condition_text",
        (~F.equal_null("sky_condition_text", "old")).alias("changed"),
    )
    table.upsert_columns(
        relabelled.filter("changed").select(*READINGS.key, "sky_condition_text")
    )
    return relabelled


def relabel_sky(store: Store, labels: Mapping[int, str]) -> DataFrame:
    """Update the labels of the given sky codes and backfill the stored readings."""
    return backfill_sky_labels(store, build_label_lookup(store.spark, labels))


def sky_condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sky condition's share of readings per country, using the current labels."""
    store = Store(spark, data_dir)
    counts = (
        store.read(READINGS)
        .dropna(subset="sky_condition")
        .groupBy(STATION, "sky_condition")
        .count()
        .join(station_countries(store.read(STATIONS)).dropna(), STATION)
        .groupBy("country_code", "sky_condition")
        .agg(F.sum("count").alias("readings"))
    )
    counts_with_total = with_group_total(counts, ["country_code"], "readings", "total")
    return with_sky_label(counts_with_total, store.read(SKY_LABELS), "label").select(
        "country_code",
        "sky_condition",
        "label",
        "readings",
        (F.col("readings") / F.col("total")).alias("share"),
    )
