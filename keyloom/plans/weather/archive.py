"""Move old readings from the live table to an archive store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import union_all
from keyloom.plans.weather.tables import READINGS, STATION
from keyloom.sources.store import Store


def archive_readings(
    source: Store, target: Store, year: int, month: int = 1
) -> DataFrame:
    """Move the readings before a month into another store, and count what lies where.

    A reading leaves the source only once the target is seen to hold it unchanged, so a run that
    stops loses nothing and can be repeated. A month below 1 counts as its year's first.

    Nothing is removed if the source is written to during the copy, be it by another job or because
    the target is the source again, behind a link or a second mount.
    """
    if source.folder.is_same_as(target.folder):
        raise ValueError(
            "the archive must be another store, or the old readings would be lost"
        )
    live = source.table(READINGS)
    archive = target.table(READINGS)
    initial_version = live.edition()
    before_cutoff_month = (F.col("year") == year) & (
        F.greatest("month", F.lit(1)) < month
    )
    to_archive = live.read().filter((F.col("year") < year) | before_cutoff_month)
    archived = (
        archive.upsert(to_archive)
        .read_around(to_archive)
        .select(F.struct(*READINGS.columns).alias("row"))
    )
    if live.edition() != initial_version:
        raise RuntimeError(
            "the live readings changed while being copied, so nothing was removed"
        )
    live.remove(
        to_archive.join(
            archived, F.struct(*READINGS.columns) == F.col("row"), "left_semi"
        )
    )
    return union_all(
        table.read()
        .groupBy(F.lit(location).alias("location"), STATION, "year", "month")
        .agg(F.count("*").alias("readings"))
        for location, table in (("live", live), ("archive", archive))
    )


def weather_archive(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Archive readings before ``year`` and count live and archived rows per station and month."""
    return archive_readings(Store.scratch(spark, data_dir), Store.scratch(spark), year)
