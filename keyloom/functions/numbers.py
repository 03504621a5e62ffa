"""Expressions that sanitize invalid numeric values before aggregation or modelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    """Replace NaN and values outside the inclusive bounds with null."""
    return F.when(value.between(low, high), value)


def clipped(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
