"""Album counts, rankings and career statistics per performer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import is_known
from keyloom.operators.ranking import rank_within, skip_top_k
from keyloom.plans.music.decades import filter_albums_with_valid_year
from keyloom.plans.music.tables import ALBUMS, PERFORMERS
from keyloom.runtime import materialize
from keyloom.sources.store import Store


def count_albums_by_credit(
    albums: DataFrame, credit_alias: str = "performer"
) -> DataFrame:
    """Compute ``album_count`` per non-null performer, naming the key column ``credit_alias``."""
    credited_albums = albums.dropna(subset="performer")
    return credited_albums.groupBy(F.col("performer").alias(credit_alias)).agg(
        F.count("*").alias("album_count")
    )


def performer_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank performers by album count within each country."""
    store = Store(spark, data_dir)
    counts = (
        store.read(PERFORMERS)
        .filter(is_known(F.col("country")))
        .select("name", "country")
        .join(count_albums_by_credit(store.read(ALBUMS), "name"), "name", "left")
        .fillna({"album_count": 0})
    )
    return rank_within(counts, ["country"], [F.desc("album_count"), F.asc("name")])


def performer_long_tail(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return credits outside the ``top`` by album count, with their share of the long tail."""
    counts = materialize(count_albums_by_credit(Store(spark, data_dir).read(ALBUMS)))
    long_tail = skip_top_k(
        counts, "performer", [F.desc("album_count"), F.asc("performer")], top
    )
    total = long_tail.agg(F.sum("album_count")).scalar()
    return long_tail.withColumn("tail_share", F.col("album_count") / total)


def performer_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's album count, first, last and peak year, debut and longest gap."""
    store = Store(spark, data_dir)
    year = F.col("year")
    yearly_stats = (
        filter_albums_with_valid_year(store.read(ALBUMS))
        .groupBy(F.col("performer").alias("name"), year)
        .agg(F.count("*").alias("albums"), F.min("title").alias("first_title"))
        .withColumn(
            "pause", year - F.lag(year).over(Window.partitionBy("name").orderBy(year))
        )
    )
    career_stats = yearly_stats.groupBy("name").agg(
        F.sum("albums").alias("album_count"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.min_by("first_title", year).alias("debut_title"),
        F.max_by(year, F.struct("albums", -year)).alias("busiest_year"),
        F.coalesce(F.max("pause"), F.lit(0)).alias("longest_gap"),
    )
    names = store.read(PERFORMERS).select("name")
    return names.join(career_stats, "name", "left").fillna({"album_count": 0})
