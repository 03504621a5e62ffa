"""Storage layouts for albums and performers, each optimized for one access pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.ranking import number_rows, rank_within
from keyloom.plans.music.tables import ALBUMS, ALBUMS_BY_COUNTRY, PERFORMERS
from keyloom.runtime import get_fixed_partition_count
from keyloom.sources.buckets import BucketedTable
from keyloom.sources.loading import write_keyed
from keyloom.sources.store import Store

_BUCKETED_TABLE_TEMPLATE = "performers_in_{}_buckets"


def rekey_albums(store: Store) -> DataFrame:
    """Upsert the albums into a table keyed by country, year and title.

    An album without a country or a year cannot be keyed and goes to the quarantine.
    """
    table = store.table(ALBUMS_BY_COUNTRY)
    return write_keyed(table, store.read(ALBUMS), ALBUMS, table.upsert).read()


def look_up_releases(
    store: Store, countries: Sequence[str], first_year: int, last_year: int
) -> DataFrame:
    """Filter the re-keyed albums by country and year, and rank by title within each pair.

    The filter is on the leading key columns, so the scan prunes non-matching row groups.
    """
    filtered = store.read(ALBUMS_BY_COUNTRY).filter(
        F.col("country").isin(*countries) & F.col("year").between(first_year, last_year)
    )
    ranked = rank_within(
        filtered.drop("quality"), ["country", "year"], [F.asc("title")]
    )
    return ranked.select("country", "year", "title", "rank", "performer", "status")


def export_sorted_albums(store: Store, folder: str) -> DataFrame:
    """Export all albums with row numbers, newest first, so file name order matches row order."""
    albums = store.read(ALBUMS).select("title", "performer", "year")
    sort_order = [
        F.desc_nulls_last("year"),
        F.asc_nulls_last("performer"),
        F.asc("title"),
    ]
    numbered = number_rows(albums, sort_order, "row_no").select(
        "row_no", *albums.columns
    )
    store.writer(numbered).save(folder)
    return store.reader().schema(numbered.schema).load(folder)


def bucket_performers(store: Store, buckets: int) -> DataFrame:
    """Write the performers hash-bucketed by name, for reuse across later lookups."""
    with store.saving(_BUCKETED_TABLE_TEMPLATE.format(buckets)) as path:
        table = BucketedTable(PERFORMERS, path, buckets).write(store.read(PERFORMERS))
    return table.read(store.spark)


def attach_performers(store: Store, buckets: int) -> DataFrame:
    """Join albums to the bucketed performers table, dropping unmatched albums."""
    performers = BucketedTable(
        PERFORMERS, store.last_saved(_BUCKETED_TABLE_TEMPLATE.format(buckets)), buckets
    )
    albums = store.read(ALBUMS).select(
        "title", F.col("performer").alias("name"), "year"
    )
    return performers.look_up(albums).select(
        "title",
        F.col("name").alias("performer"),
        "year",
        F.col("country").alias("performer_country"),
        F.col("type").alias("performer_type"),
    )


def albums_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The albums under the key country, year and title."""
    return rekey_albums(Store.scratch(spark, data_dir))


def albums_country_year_lookup(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("Veldora", "Téravie", "Korr/Venn"),
    first_year: int = 1990,
    last_year: int = 1999,
) -> DataFrame:
    """Look up albums by country and year range in the re-keyed table, ranked by title."""
    store = Store.scratch(spark, data_dir)
    rekey_albums(store)
    return look_up_releases(store, countries, first_year, last_year)


def rekey_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key collisions that re-keying albums by performer and year would cause."""
    albums = Store(spark, data_dir).read(ALBUMS).dropna(subset=["performer", "year"])
    return (
        albums.groupBy("performer", "year")
        .agg(
            F.count("*").alias("album_count"),
            F.max("title").alias("kept_title"),
            (F.count("*") - 1).alias("lost"),
            F.count_distinct("country").alias("countries"),
        )
        .filter(F.col("lost") > 0)
    )


def albums_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all albums globally sorted, with row numbers for pagination."""
    store = Store.scratch(spark, data_dir)
    return export_sorted_albums(store, store.folder.path("albums_export"))


def join_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich albums with performer details by joining to performers bucketed by name."""
    store = Store.scratch(spark, data_dir)
    num_buckets = get_fixed_partition_count(spark)
    bucket_performers(store, num_buckets)
    return attach_performers(store, num_buckets)
