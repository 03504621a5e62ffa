"""Monthly mean temperature and pressure, computed on demand or stored and refreshed on ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import UNKNOWN
from keyloom.plans.weather.ingest import ingest_readings
from keyloom.plans.weather.seasons import (
    FRENCH_SPRING,
    MEASURES,
    Season,
    monthly_means,
    store_season,
)
from keyloom.plans.weather.tables import (
    READINGS,
    STATION,
    STATIONS,
    WEATHER_LINES,
    station_countries,
    filter_valid_temperature,
)
from keyloom.sources.store import Store


def refresh_monthly_means(
    store: Store, lines: DataFrame, season: Season = FRENCH_SPRING
) -> DataFrame:
    """Ingest CSV readings and return a season's stored means, which later loads also refresh."""
    store_season(store, season)
    ingest_readings(store, lines)
    return store.read(season.means_table)


def weather_monthly_means(
    spark: SparkSession,
    data_dir: str,
    country: str = FRENCH_SPRING.country,
    first_month: int = FRENCH_SPRING.first_month,
    last_month: int = FRENCH_SPRING.last_month,
) -> DataFrame:
    """Compute monthly mean temperature and pressure across all stations in one country."""
    means = monthly_means(
        Store(spark, data_dir), Season(country, first_month, last_month)
    )
    return means.select("year_month", *MEASURES).orderBy("year_month")


def weather_means_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending readings into a scratch store and return the refreshed monthly means."""
    store = Store.scratch(spark, data_dir)
    return refresh_monthly_means(store, store.read(WEATHER_LINES))


def weather_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperature per country, both over readings and over station means."""
    store = Store(spark, data_dir)
    return (
        filter_valid_temperature(store.read(READINGS))
        .groupBy(STATION, "year", "month")
        .agg(F.count("*").alias("count"), F.sum("temperature").alias("sum"))
        .join(station_countries(store.read(STATIONS)), STATION, "left")
        .fillna({"country_code": UNKNOWN})
        .groupBy("country_code", "year", "month")
        .agg(
            F.sum("count").alias("readings"),
            F.count("*").alias("stations"),
            (F.sum("sum") / F.sum("count")).alias("reading_mean"),
            F.avg(F.col("sum") / F.col("count")).alias("station_mean"),
        )
    )
