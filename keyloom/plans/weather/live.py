"""Streaming weather ingestion that tolerates out-of-order and duplicate input."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators import unchanged
from keyloom.plans.weather.ingest import READINGS_CSV
from keyloom.plans.weather.labels import create_sky_labels, with_sky_label
from keyloom.plans.weather.seasons import MEASURES
from keyloom.plans.weather.tables import READINGS, SKY_LABELS, STATION, WEATHER_LINES
from keyloom.sources.lines import number_lines, with_splits
from keyloom.sources.loading import rejected_lines_spec, upsert_csv
from keyloom.sources.spec import TableSpec, hash_partition_expr
from keyloom.sources.store import Store
from keyloom.sources.versions import Load
from keyloom.streaming.landing import read_text_landing, replay
from keyloom.streaming.sinks import for_each_batch

# Readings are versioned by source line ID, so a late or duplicate file cannot overwrite a newer
# correction. The table is partitioned by month and, as the months grow, by a hash of the station.
LIVE_READINGS = dataclasses.replace(
    READINGS,
    name="live_readings",
    columns={**READINGS.columns, "line_id": "bigint"},
    version="line_id",
    split_by=(hash_partition_expr("year", "month"),),
    partitions=1,
)

# Raw files have no line IDs, so the row with the greatest (file name, line number) is kept.
DELIVERED_READINGS = dataclasses.replace(
    LIVE_READINGS,
    name="delivered_readings",
    columns={
        **READINGS.columns,
        "origin": "struct<file_name: string, line_no: bigint>",
    },
    version="origin",
)

DELIVERED_FILES = TableSpec(
    "delivered_files", {"file_name": "string", "lines": "bigint"}, key=("file_name",)
)

STATION_MEANS = TableSpec(
    "station_monthly_means",
    {
        STATION: "string",
        "year": "int",
        "month": "int",
        "readings": "bigint",
        **dict.fromkeys(MEASURES, "double"),
    },
    key=(STATION, "year", "month"),
    split_by=(hash_partition_expr("year"),),
)

STATION_MEANS_READINGS = dataclasses.replace(
    LIVE_READINGS,
    name="station_monthly_means_readings",
    columns={
        name: LIVE_READINGS.columns[name]
        for name in (*READINGS.key, *MEASURES, "line_id")
    },
    descending=(),
)


def follow_readings(
    store: Store, lines: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert streamed CSV lines with their current sky label, quarantining invalid lines once."""
    table = store.table(LIVE_READINGS).create()

    def upsert_batch(batch: DataFrame, _: Load) -> None:
        labels = store.read(SKY_LABELS)
        upsert_csv(
            table, READINGS_CSV.parse(batch), lambda df: with_sky_label(df, labels)
        )

    return [for_each_batch(lines, store, LIVE_READINGS.name, upsert_batch, every)]


def follow_csv_files(
    store: Store, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert readings from plain or compressed CSV files as they arrive in a landing folder.

    Files are identified by name without the compression suffix, so redelivery is idempotent.
    """
    table = store.table(DELIVERED_READINGS).create()
    files = store.table(DELIVERED_FILES).create()
    store.table(rejected_lines_spec(DELIVERED_READINGS)).create()
    create_sky_labels(store)

    def enrich_readings(df: DataFrame) -> DataFrame:
        with_origin = df.withColumn("origin", F.struct("file_name", "line_no"))
        return with_sky_label(with_origin, store.read(SKY_LABELS))

    def upsert_batch(batch: DataFrame, _: Load) -> None:
        lines = number_lines(batch, folder)
        upsert_csv(table, READINGS_CSV.parse(lines), enrich_readings)
        files.upsert(lines.groupBy("file_name").agg(F.max("line_no").alias("lines")))

    text_stream = with_splits(read_text_landing(store.spark, folder))
    return [
        for_each_batch(text_stream, store, DELIVERED_READINGS.name, upsert_batch, every)
    ]


def account_for_files(store: Store) -> DataFrame:
    """Summarize the lines, rejects and stored readings from each ingested CSV file."""
    reject_stats = (
        store.read(rejected_lines_spec(DELIVERED_READINGS))
        .groupBy("file_name")
        .agg(F.count("*").alias("rejected"), F.min("line_id").alias("first_rejected"))
    )
    reading_stats = (
        store.read(DELIVERED_READINGS)
        .groupBy("origin.file_name")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
        )
    )
    files = store.read(DELIVERED_FILES).join(reject_stats, "file_name", "left")
    return files.join(reading_stats, "file_name", "left").fillna(
        0, ["rejected", "readings"]
    )


def follow_station_means(
    store: Store, lines: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each station's monthly means as readings and corrections arrive.

    Only the station-months in a batch are recomputed, using the latest version of each reading.
    Unlike updating running sums, this is safe to retry and does not accumulate rounding error.
    """
    readings = store.table(STATION_MEANS_READINGS).create()
    means = store.table(STATION_MEANS).create()

    def update_means(batch: DataFrame, _: Load) -> None:
        affected_keys = batch.select(*STATION_MEANS.key).distinct()
        means.upsert(
            readings.upsert(batch)
            .read_around(affected_keys)
            .join(affected_keys, list(STATION_MEANS.key), "left_semi")
            .groupBy(*STATION_MEANS.key)
            .agg(
                F.count("*").alias("readings"),
                *(F.avg(name).alias(name) for name in MEASURES),
            )
        )

    parsed = STATION_MEANS_READINGS.bind(READINGS_CSV.rows(lines))
    return [
        for_each_batch(
            parsed, store, STATION_MEANS.name, update_means, every, keep=unchanged
        )
    ]


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending lines and return the latest version of each reading with its line ID."""
    return replay(follow_readings, spark, data_dir, WEATHER_LINES, "line_id").read(
        LIVE_READINGS
    )


def stream_weather_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending lines and return each station's monthly means."""
    store = replay(follow_station_means, spark, data_dir, WEATHER_LINES, "line_id")
    return store.read(STATION_MEANS)
