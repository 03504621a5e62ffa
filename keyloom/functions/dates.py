"""Expressions for years, decades and date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.text import matches


def decade_start(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year.cast("bigint") - F.pmod(year, F.lit(10))


def decade_label(year: Column) -> Column:
    """Format the year's decade as a range with an exclusive end: 1994 becomes ``1990-2000``."""
    start = decade_start(year)
    return F.concat(start.cast("string"), F.lit("-"), (start + 10).cast("string"))


def year_month_key(year: Column, month: Column) -> Column:
    """Format a year and two-digit month, such as ``2014-03``. Return null if either is null."""
    return F.when(
        year.isNotNull() & month.isNotNull(), F.format_string("%d-%02d", year, month)
    )


def complete_partial_date(text: Column) -> Column:
    """Pad ``yyyy`` and ``yyyy-MM`` to the first day of the period, leaving other values unchanged.

    Only the format is checked, so ``1980-13`` becomes ``1980-13-01``.
    """
    return (
        F.when(matches(text, "[0-9]{4}"), F.concat(text, F.lit("-01-01")))
        .when(matches(text, "[0-9]{4}-[0-9]{2}"), F.concat(text, F.lit("-01")))
        .otherwise(text)
    )


def parse_date_strict(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date from year 1 onwards. Return null for any other input."""
    return F.when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )
