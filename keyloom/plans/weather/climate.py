"""Temperature quantiles per country and month, and clustering of stations by climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import skew_join
from keyloom.operators.learning import SEED, feature_vector
from keyloom.plans.weather.tables import (
    READINGS,
    STATION,
    STATIONS,
    station_countries,
    filter_valid_temperature,
)
from keyloom.runtime import materialize_and_count
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

CLIMATE_FEATURES = ("mean_temperature", "spread")

CLIMATE_CENTRES = TableSpec(
    "climate_centres",
    {
        "cluster": "int",
        "stations": "bigint",
        **dict.fromkeys(CLIMATE_FEATURES, "double"),
    },
    key=("cluster",),
)


def cluster_climates(
    store: Store, climates: int = 5, min_readings: int = 24
) -> DataFrame:
    """Cluster stations with k-means on the mean and standard deviation of their temperatures.

    Both features are standardized to give them equal weight. Centroids are stored in degrees.
    """
    profiles, station_count = materialize_and_count(
        filter_valid_temperature(store.read(READINGS))
        .groupBy(STATION)
        .agg(
            F.count("*").alias("count"),
            F.avg("temperature").alias("mean_temperature"),
            F.stddev_pop("temperature").alias("spread"),
        )
        .filter(F.col("count") >= min_readings)
        .drop("count")
    )
    if station_count > 1:
        features_df = _standardize_features(profiles)
        estimator = KMeans(
            k=climates, seed=SEED, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        clustered = estimator.fit(features_df).transform(features_df).drop("features")
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))
    store.table(CLIMATE_CENTRES).rebuild(
        clustered.groupBy("cluster").agg(
            F.count("*").alias("stations"),
            *(F.avg(name).alias(name) for name in CLIMATE_FEATURES),
        )
    )
    return clustered


def _standardize_features(profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
    )
    scaled = [
        F.try_divide(F.col(name) - mean, F.lit(stddev))
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, stats.first(), strict=True)
    ]
    return profiles.withColumn("features", feature_vector(scaled))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature mean, standard deviation and climate cluster (k=5)."""
    return cluster_climates(Store.scratch(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and calendar month."""
    store = Store(spark, data_dir)
    readings = filter_valid_temperature(store.read(READINGS)).select(
        STATION, "month", "temperature"
    )
    estimates = F.percentile_approx(
        "temperature", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(readings, station_countries(store.read(STATIONS)).dropna(), [STATION])
        .groupBy("country_code", "month")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
