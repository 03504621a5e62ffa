"""Load stations and readings from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import union_all
from keyloom.operators.merge import latest_per_key
from keyloom.plans.weather.labels import create_sky_labels, with_sky_label
from keyloom.plans.weather.seasons import refresh_seasons
from keyloom.plans.weather.tables import (
    READINGS,
    SKY_LABELS,
    STATION,
    STATIONS,
    WEATHER_LINES,
)
from keyloom.runtime import materialize
from keyloom.sources.csv import PlainCsv, QuotedCsv, decimal, integer, text
from keyloom.sources.lines import BULK_LINES, filter_lines_by_file
from keyloom.sources.loading import (
    quarantine,
    rejected_lines_spec,
    reload_csv,
    upsert_csv,
)
from keyloom.sources.store import Store

_TIME_PART = integer(digits=4, signed=False)
_MEASURE = decimal(6, "float")

STATIONS_CSV = QuotedCsv(
    {
        "id": text(),
        "name": text().optional(),
        "country_code": text().optional(),
        "state_code": text().optional(),
        "call_sign": text().optional(),
        "lat": _MEASURE.optional(),
        "long": _MEASURE.optional(),
        "elevation": _MEASURE.optional(),
    }
)

READINGS_CSV = PlainCsv(
    {
        STATION: text(fault="no_station"),
        "year": _TIME_PART,
        "month": _TIME_PART,
        "day": _TIME_PART,
        "hour": _TIME_PART,
        "temperature": _MEASURE,
        "dewpoint": _MEASURE,
        "pressure": _MEASURE,
        "wind_direction": decimal(6, "float", cut_to="int"),
        "wind_speed": _MEASURE,
        "sky_condition": decimal(6, "float", cut_to="bigint"),
        "one_hour_precip": _MEASURE,
        "six_hour_precip": _MEASURE,
    }
)


def load_stations(store: Store, lines: DataFrame) -> DataFrame:
    """Create any missing weather tables, then overwrite the stations table from CSV."""
    store.table(READINGS).create()
    create_sky_labels(store)
    return reload_csv(store.table(STATIONS), STATIONS_CSV.parse(lines)).read()


def ingest_readings(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert CSV readings with their sky labels, keeping the last line per station and hour.

    Also refreshes any stored monthly means.
    """
    create_sky_labels(store)
    parsed = READINGS_CSV.parse(lines)
    labels = store.read(SKY_LABELS)
    table = upsert_csv(
        store.table(READINGS), parsed, lambda df: with_sky_label(df, labels)
    )
    refresh_seasons(store, parsed.rows)
    return table.read()


def validate_readings(store: Store, lines: DataFrame) -> DataFrame:
    """Quarantine invalid CSV lines, each with its first error, without loading any readings."""
    return quarantine(
        store, rejected_lines_spec(READINGS), READINGS_CSV.rejects(lines)
    ).read()


def preview_ingest(store: Store, lines: DataFrame) -> DataFrame:
    """Dry-run a load of CSV readings and return line counts per file and outcome.

    Invalid lines are ``rejected``, and valid ones are ``superseded`` if a later one has the same
    key. The rest are ``added`` (new key), ``corrected`` (updates a stored row) or ``unchanged``.
    """
    key = list(READINGS.key)
    measures = F.struct(*(name for name in READINGS_CSV.fields if name not in key))
    valid = READINGS_CSV.rows(lines).select(
        *key, "line_id", "file_name", measures.alias("new")
    )
    latest = materialize(latest_per_key(valid, key, ["line_id"]))
    matched = store.read(READINGS).join(latest, key, "left_semi")
    existing = matched.select(*key, measures.alias("old"))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("corrected")
    )
    tagged_dfs = [
        lines.select("file_name", F.lit("lines").alias("tally")),
        READINGS_CSV.rejects(lines).select(
            "file_name", F.lit("rejected").alias("tally")
        ),
        latest.join(existing, key, "left").select(
            "file_name", change_type.alias("tally")
        ),
    ]
    outcomes = ["rejected", "added", "corrected", "unchanged"]
    return (
        union_all(tagged_dfs)
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(F.col("tally") == name).alias(name)
                for name in ["lines", *outcomes]
            )
        )
        .withColumn("superseded", F.col("lines") - sum(map(F.col, outcomes)))
    )


def weather_stations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table that loading the export ``stations.csv`` gives."""
    store = Store.scratch(spark, data_dir)
    return load_stations(
        store, filter_lines_by_file(store.read(BULK_LINES), "stations.csv")
    )


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending CSV files into the readings table and return all readings."""
    store = Store.scratch(spark, data_dir)
    return ingest_readings(store, store.read(WEATHER_LINES))


def weather_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines in the pending files, each with its first error."""
    return validate_readings(
        Store.scratch(spark), Store(spark, data_dir).read(WEATHER_LINES)
    )


def weather_ingest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the pending files and return line counts per file and outcome."""
    store = Store(spark, data_dir)
    return preview_ingest(store, store.read(WEATHER_LINES))


def csv_scan_headerless(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the valid lines in the pending files into typed readings with source metadata.

    If ``strict`` is set, an invalid line fails the job.
    """
    return READINGS_CSV.rows(Store(spark, data_dir).read(WEATHER_LINES), strict)
