"""Per-station time series analysis. Readings with invalid timestamps are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.instants import HOUR, epoch_hour_parts, format_epoch_seconds
from keyloom.operators.series import consecutive_runs, find_gaps, with_lookback_columns
from keyloom.plans.weather.tables import (
    READINGS,
    STATION,
    rainfall,
    with_epoch_hour,
    valid_measure,
    filter_valid_temperature,
)
from keyloom.sources.store import Store


def station_reporting_gaps(
    spark: SparkSession, data_dir: str, above_hours: int = 6
) -> DataFrame:
    """Find gaps longer than ``above_hours`` between each station's consecutive readings."""
    readings = with_epoch_hour(Store(spark, data_dir).read(READINGS))
    return find_gaps(readings, STATION, "tick", above_hours).select(
        STATION,
        format_epoch_seconds(F.col("before") * HOUR).alias("last_seen"),
        format_epoch_seconds(F.col("after") * HOUR).alias("next_seen"),
        (F.col("after") - F.col("before")).alias("gap_hours"),
    )


def weather_rolling_24h(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Compute each station's rolling mean temperature and total rainfall at every reading."""

    def rolling_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - hours, 0)
        return {
            "readings": F.count("*").over(frame),
            "mean_temperature": F.avg("temperature").over(frame),
            "precipitation": F.coalesce(F.sum("rain").over(frame), F.lit(0.0)),
        }

    readings = with_epoch_hour(Store(spark, data_dir).read(READINGS)).select(
        *READINGS.key,
        "tick",
        valid_measure("temperature").alias("temperature"),
        rainfall().alias("rain"),
    )
    rolling_df = with_lookback_columns(
        readings, STATION, "tick", hours - 1, rolling_aggregates
    )
    return rolling_df.drop("tick", "temperature", "rain")


def frost_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find each station's runs of consecutive days with a minimum temperature below zero."""
    readings = filter_valid_temperature(Store(spark, data_dir).read(READINGS))
    frost_days = (
        with_epoch_hour(readings.filter(F.col("temperature") < 0))
        .groupBy(STATION, F.floor(F.col("tick") / 24).cast("int").alias("date"))
        .agg(F.min("temperature").alias("coldest"))
    )
    spells = consecutive_runs(frost_days, STATION, "date", {"coldest": F.min})
    return spells.select(
        STATION,
        F.date_from_unix_date("start").cast("string").alias("first_day"),
        F.date_from_unix_date("end").cast("string").alias("last_day"),
        (F.col("end") - F.col("start") + 1).alias("days"),
        "coldest",
    ).filter(F.col("days") >= min_days)


def temperature_gap_fill(
    spark: SparkSession, data_dir: str, max_hours: int = 6
) -> DataFrame:
    """Return hourly temperatures per station, linearly interpolating gaps up to ``max_hours``."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "since": F.lag("tick").over(window),
            "earlier": F.lag("later").over(window),
        }

    readings = with_epoch_hour(
        filter_valid_temperature(Store(spark, data_dir).read(READINGS))
    ).select(STATION, "tick", F.col("temperature").cast("double").alias("later"))
    end, start, hour, start_temp, end_temp = map(
        F.col, ("tick", "since", "at", "earlier", "later")
    )
    first_hour = F.when(end - start <= max_hours, start + 1).otherwise(end)
    interpolated = start_temp + (end_temp - start_temp) * (hour - start) / (end - start)
    return (
        with_lookback_columns(readings, STATION, "tick", max_hours, lag_columns)
        .withColumn("at", F.explode(F.sequence(first_hour, end)))
        .select(
            STATION,
            *epoch_hour_parts(hour),
            F.round(F.when(hour < end, interpolated).otherwise(end_temp), 4).alias(
                "temperature"
            ),
            (hour < end).alias("filled"),
        )
    )
