"""Merge strategies for writes to the same key: row-level, cell-level and additive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.ranking import top_k_per_group

CELLS = "_cells"


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a predicate that all ``key`` columns are non-null, as required to store a row."""
    condition = F.lit(True)
    for name in key:
        condition &= F.col(name).isNotNull()
    return condition


def latest_per_key(
    rows: DataFrame, key: Sequence[str], latest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``latest_by`` values.

    Ties are broken on the remaining columns in descending order, so the result is deterministic
    regardless of partitioning or retries.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *latest_by)]
    order_by = [F.desc(name) for name in (*latest_by, *value_cols)] or [F.asc(key[-1])]
    return top_k_per_group(rows, key, order_by, 1, "_place").drop("_place")


def latest_per_cell(
    updates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    latest_by: str | None = None,
    changed: str | None = None,
) -> DataFrame:
    """Merge partial updates into one patch per key.

    Each update sets the ``columns`` listed in its ``changed`` array column, or all of them if
    ``changed`` is not given. In the patch, a cell that was never updated is null, whereas a cell
    explicitly set to null is a struct containing null.
    """
    order_fields = [F.col(latest_by).alias("order")] if latest_by else []

    def get_latest_cell(name: str) -> Column:
        cell = F.struct(*order_fields, F.col(name).alias("value"))
        return F.max(
            F.when(F.array_contains(changed, name), cell) if changed else cell
        ).alias(name)

    if changed:
        updates = updates.filter(F.arrays_overlap(changed, F.lit(list(columns))))
    return updates.groupBy(*key).agg(
        F.struct(*map(get_latest_cell, columns)).alias(CELLS)
    )


def patch_per_key(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Upsert patches from :func:`latest_per_cell` into the stored rows, returning one row per key.

    ``rows`` is the union of stored rows and patches. For a new key, cells that the patch does not
    set remain null.
    """
    stored_first_window = Window.partitionBy(*key).orderBy(F.col(CELLS).isNotNull())
    rows_with_patch = rows.withColumns(
        {
            "_place": F.row_number().over(stored_first_window),
            "_patch": F.coalesce(F.lead(CELLS).over(stored_first_window), CELLS),
        }
    )

    def apply_patch(name: str) -> Column:
        cell = F.col("_patch")[name]
        return F.when(cell.isNotNull(), cell["value"]).otherwise(F.col(name))

    return (
        rows_with_patch.filter(F.col("_place") == 1)
        .withColumns({name: apply_patch(name) for name in columns})
        .drop("_place", "_patch", CELLS)
    )


def sum_per_key(
    rows: DataFrame,
    key: Sequence[str],
    counters: Sequence[str],
    drop_zeros: bool = False,
) -> DataFrame:
    """Sum each counter by key. If ``drop_zeros`` is set, drop rows whose sums are all zero."""
    sums = rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in counters))
    return (
        sums.filter(F.greatest(F.lit(0), *map(F.abs, counters)) > 0)
        if drop_zeros
        else sums
    )
