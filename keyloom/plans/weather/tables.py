"""Weather table specs and value validation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import prevent_inlining
from keyloom.functions.instants import epoch_hours
from keyloom.functions.numbers import finite, null_if_out_of_range
from keyloom.sources.lines import lines_table
from keyloom.sources.spec import TableSpec

STATION = "weather_station"
TIME_PARTS = ("year", "month", "day", "hour")

# Inclusive (min, max) plausible values for each measure, in Celsius, hPa, degrees and m/s.
VALID_RANGES = {
    "temperature": (-90, 60),
    "dewpoint": (-100, 60),
    "pressure": (850, 1100),
    "wind_direction": (0, 360),
    "wind_speed": (0, 120),
}

WEATHER_LINES = lines_table("weather_lines")

STATIONS = TableSpec(
    "weather_station",
    {
        "id": "string",
        "name": "string",
        "country_code": "string",
        "state_code": "string",
        "call_sign": "string",
        "lat": "float",
        "long": "float",
        "elevation": "float",
    },
    key=("id",),
)

READINGS = TableSpec(
    "raw_weather_data",
    {
        STATION: "string",
        "year": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
        "temperature": "float",
        "dewpoint": "float",
        "pressure": "float",
        "wind_direction": "int",
        "wind_speed": "float",
        "sky_condition": "bigint",
        "sky_condition_text": "string",
        "one_hour_precip": "float",
        "six_hour_precip": "float",
    },
    key=(STATION, *TIME_PARTS),
    descending=TIME_PARTS,
    partitions=16,
)

SKY_LABELS = TableSpec(
    "sky_condition_lookup", {"code": "bigint", "condition": "string"}, key=("code",)
)


def valid_measure(measure: str) -> Column:
    """Return the measure's value, or null if it is outside its valid range."""
    return null_if_out_of_range(F.col(measure), *VALID_RANGES[measure])


def filter_valid_temperature(readings: DataFrame) -> DataFrame:
    """Keep readings whose temperature is within the valid range."""
    return readings.filter(F.col("temperature").between(*VALID_RANGES["temperature"]))


def rainfall() -> Column:
    """Return the one-hour precipitation, or null if it is negative or not finite."""
    return F.when(F.col("one_hour_precip") >= 0, finite(F.col("one_hour_precip")))


def reading_hour() -> Column:
    """Return a reading's hours since the Unix epoch, or null if its timestamp is invalid."""
    return epoch_hours(*map(F.col, TIME_PARTS))


def with_epoch_hour(readings: DataFrame) -> DataFrame:
    """Add the epoch hour as ``tick`` and drop readings with invalid timestamps."""
    return readings.withColumn("tick", prevent_inlining(reading_hour())).dropna(
        subset="tick"
    )


def station_countries(stations: DataFrame) -> DataFrame:
    """Return each station's ``country_code``, with ``id`` aliased to the readings' join key."""
    return stations.select(F.col("id").alias(STATION), "country_code")
