"""Geospatial expressions for latitude and longitude in degrees, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range, rejecting sentinel values such as -999.999."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, rounded to whole metres."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    )
    return F.floor(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0))) + 0.5)


def position(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` in metres.

    This avoids special cases at the poles and the date line. The origin is offset from the Earth's
    centre by two radii along each axis, so every coordinate is between one and three radii.
    """
    cos_lat = F.cos(F.radians(lat))
    axes = {
        "x": cos_lat * F.cos(F.radians(lon)),
        "y": cos_lat * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)),
    }
    return F.struct(
        *(((coord + 2) * EARTH_RADIUS_M).alias(axis) for axis, coord in axes.items())
    )
