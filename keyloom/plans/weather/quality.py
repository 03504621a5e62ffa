"""Data quality checks for invalid or anomalous readings that ingestion does not reject."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import skew_join
from keyloom.plans.weather.tables import (
    VALID_RANGES,
    READINGS,
    STATION,
    reading_hour,
    filter_valid_temperature,
)
from keyloom.sources.store import Store


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with invalid timestamps or out-of-range values per station.

    Null measures do not count as failures.
    """

    def is_out_of_range(measure: str) -> Column:
        return ~F.col(measure).between(*VALID_RANGES[measure])

    checks = {
        "bad_time": reading_hour().isNull(),
        "bad_temperature": is_out_of_range("temperature"),
        "bad_pressure": is_out_of_range("pressure"),
        "bad_wind": is_out_of_range("wind_direction") | is_out_of_range("wind_speed"),
    }
    return (
        Store(spark, data_dir)
        .read(READINGS)
        .withColumns(checks)
        .groupBy(STATION)
        .agg(
            F.count("*").alias("readings"),
            *(F.count_if(check).alias(check) for check in checks),
            F.count_if(reduce(operator.or_, map(F.col, checks))).alias("faulty"),
            F.count_if(F.col("temperature").isNull()).alias("no_temperature"),
        )
    )


def temperature_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, min_readings: int = 30
) -> DataFrame:
    """Find temperature outliers by z-score within each station and calendar month.

    A month's min and max show whether it has any outliers, so only months that do are joined back.
    """

    def z_score(col_name: str) -> Column:
        return F.try_divide(F.col(col_name) - F.col("usual"), "spread")

    raw_readings = Store(spark, data_dir).read(READINGS)
    readings = filter_valid_temperature(raw_readings).select(
        *READINGS.key, "temperature"
    )
    outlier_months = (
        readings.groupBy(STATION, "month")
        .agg(
            F.count("*").alias("count"),
            F.avg("temperature").alias("usual"),
            F.stddev_pop("temperature").alias("spread"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
        )
        .filter(
            (F.col("count") >= min_readings) & (F.col("coldest") < F.col("warmest"))
        )
        .filter((z_score("coldest") < -deviations) | (z_score("warmest") > deviations))
        .select(STATION, "month", "usual", "spread")
    )
    return (
        skew_join(readings, outlier_months, [STATION, "month"])
        .select(*readings.columns, "usual", z_score("temperature").alias("z_score"))
        .filter(F.abs("z_score") > deviations)
    )
