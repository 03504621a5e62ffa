"""Spatial queries on weather stations: nearest neighbours and proximity networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.geo import is_valid_coordinate
from keyloom.operators.joins import skew_join
from keyloom.operators.spatial import nearest_neighbours, proximity_groups
from keyloom.plans.weather.tables import STATIONS
from keyloom.runtime import materialize
from keyloom.sources.store import Store


def get_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Return the ``id``, ``lat`` and ``long`` of stations with valid coordinates."""
    return stations.filter(is_valid_coordinate(F.col("lat"), F.col("long"))).select(
        "id", "lat", "long"
    )


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each station's nearest neighbours, for use as fallbacks during an outage."""
    return nearest_neighbours(
        get_valid_coordinates(Store(spark, data_dir).read(STATIONS)), count
    )


def station_networks(
    spark: SparkSession, data_dir: str, step_metres: int = 25_000
) -> DataFrame:
    """Group stations into connected components, linking those within ``step_metres``.

    Each network is identified by its minimum station ID.
    """
    stations = get_valid_coordinates(Store(spark, data_dir).read(STATIONS))
    members = materialize(proximity_groups(stations, step_metres))
    networks = members.groupBy("group").agg(
        F.min("id").alias("network_id"), F.count("*").alias("network_size")
    )
    return skew_join(members, networks, ["group"]).drop("group")
