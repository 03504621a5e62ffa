"""Re-keyed and aggregated readings tables, each optimized for one access pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import skew_join
from keyloom.operators.ranking import top_k_per_group
from keyloom.plans.weather.tables import (
    READINGS,
    STATION,
    STATIONS,
    TIME_PARTS,
    rainfall,
    station_countries,
    valid_measure,
)
from keyloom.sources.loading import write_keyed
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

DATE_PARTS = ("year", "month", "day")

READINGS_BY_COUNTRY_DAY = TableSpec(
    "readings_by_country_day",
    {"country_code": "string", **READINGS.columns},
    key=("country_code", *TIME_PARTS, STATION),
    descending=("hour",),
)

DAILY_SUMMARY = TableSpec(
    "daily_weather_summary",
    {
        STATION: "string",
        **dict.fromkeys(DATE_PARTS, "int"),
        "readings": "bigint",
        "min_temperature": "float",
        "max_temperature": "float",
        "mean_temperature": "double",
        "precipitation": "double",
    },
    key=(STATION, *DATE_PARTS),
    descending=DATE_PARTS,
)


def rekey_readings(store: Store) -> DataFrame:
    """Upsert the readings into a table clustered by country and day.

    Readings whose station is unknown or has no country are quarantined.
    """
    table = store.table(READINGS_BY_COUNTRY_DAY)
    countries = station_countries(store.read(STATIONS))
    readings = skew_join(store.read(READINGS), countries, [STATION], "left")
    return write_keyed(table, readings, READINGS, table.upsert).read()


def rebuild_daily_summary(store: Store) -> DataFrame:
    """Aggregate hourly readings into a daily summary table per station, sorted newest first."""
    temperature = valid_measure("temperature")
    daily_summary = (
        store.read(READINGS)
        .groupBy(*DAILY_SUMMARY.key)
        .agg(
            F.count("*").alias("readings"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.coalesce(F.sum(rainfall()), F.lit(0.0)).alias("precipitation"),
        )
    )
    return store.table(DAILY_SUMMARY).rebuild(daily_summary).read()


def weather_rekey_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the readings and return reading and station counts per country and day."""
    return (
        rekey_readings(Store.scratch(spark, data_dir))
        .groupBy("country_code", *DATE_PARTS)
        .agg(
            F.count("*").alias("readings"), F.count_distinct(STATION).alias("stations")
        )
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperature range, mean temperature and rainfall."""
    return rebuild_daily_summary(Store.scratch(spark, data_dir))


def latest_readings_per_station(
    spark: SparkSession, data_dir: str, count: int = 24
) -> DataFrame:
    """Return the latest ``count`` readings per station from a table sorted newest first."""
    table = Store.scratch(spark, data_dir).table(READINGS)
    readings = table.rebuild(table.read()).read()
    latest = top_k_per_group(
        readings, [STATION], [F.desc(part) for part in TIME_PARTS], count
    )
    return latest.select(STATION, "rank", *TIME_PARTS, "temperature", "pressure")
