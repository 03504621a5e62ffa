"""Expressions for array columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_set(entries: Column) -> Column:
    """Return the distinct non-null elements in ascending order. A null array becomes empty."""
    return F.sort_array(
        F.array_except(F.coalesce(entries, F.array()), F.array(F.lit(None)))
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive column expression so it is not inlined into downstream filters.

    The optimizer would otherwise copy the whole expression into every filter on that column.
    """
    return F.explode(F.array(expr))
