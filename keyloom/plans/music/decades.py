"""Album counts per decade, by performer country and style.

Each report pre-aggregates albums by credited performer and decade to avoid join skew. The credit
used for compilations can be a hot key, but is reduced to one row per decade before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.dates import decade_label, decade_start
from keyloom.functions.sketches import distinct_sketch
from keyloom.functions.text import UNKNOWN, is_known
from keyloom.operators.joins import with_group_total
from keyloom.operators.ranking import top_k_with_others
from keyloom.plans.music.styles import known_styles
from keyloom.plans.music.tables import (
    ALBUMS,
    ALBUMS_BY_DECADE,
    HIGH_VOLUME_DECADES,
    PERFORMERS,
)
from keyloom.sources.catalog import register_sql_function, run_sql
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

# Earlier years are placeholders for an unknown release year.
MIN_VALID_YEAR = 1900

DECADE_SKETCHES = TableSpec(
    "performer_sketches_by_country_and_decade",
    {
        "country": "string",
        "decade": "string",
        "album_count": "bigint",
        "sketch": "binary",
    },
    key=("country", "decade"),
)

DECADE_FUNCTION_BODY = "concat(floor(year / 10) * 10, '-', floor(year / 10) * 10 + 10)"

HIGH_VOLUME_DECADES_QUERY = """
    WITH credits AS (
        SELECT performer, {decade}(year) AS decade, count(title) AS albums
        FROM albums
        WHERE year >= :first_year
        GROUP BY performer, {decade}(year)
    )
    SELECT c.decade, p.country, sum(c.albums) AS album_count
    FROM credits c JOIN performers p ON c.performer = p.name
    WHERE p.country <> :unknown
    GROUP BY c.decade, p.country
    HAVING sum(c.albums) > :above
"""


def filter_albums_with_valid_year(albums: DataFrame) -> DataFrame:
    """Return albums released in or after ``MIN_VALID_YEAR``."""
    return albums.filter(F.col("year") >= MIN_VALID_YEAR)


def count_by_performer_and_decade(
    albums: DataFrame, performers: DataFrame
) -> DataFrame:
    """Compute ``album_count`` per performer and ``decade``, then inner join to ``performers``."""
    return (
        filter_albums_with_valid_year(albums)
        .groupBy(
            F.col("performer").alias("name"),
            decade_start(F.col("year")).alias("decade"),
        )
        .agg(F.count("*").alias("album_count"))
        .join(performers, "name")
        .withColumn("decade", decade_label(F.col("decade")))
    )


def count_by_decade_and_country(albums: DataFrame, performers: DataFrame) -> DataFrame:
    """Count albums by decade and known performer country (not release country)."""
    return (
        count_by_performer_and_decade(albums, performers)
        .filter(is_known(F.col("country")))
        .groupBy("decade", "country")
        .agg(F.sum("album_count").alias("album_count"))
    )


def rebuild_albums_by_decade(store: Store) -> DataFrame:
    """Rebuild the table of album counts by decade and performer country."""
    counts = count_by_decade_and_country(store.read(ALBUMS), store.read(PERFORMERS))
    return store.table(ALBUMS_BY_DECADE).rebuild(counts).read()


def rebuild_busy_decades(
    store: Store, above: int = 250, function: str = "decade_of"
) -> DataFrame:
    """Rebuild the table of decade-country pairs with more than ``above`` albums, using Spark SQL.

    Registers the decade label as a SQL function named ``function``, which later queries can reuse.
    """
    register_sql_function(store.spark, function, "year BIGINT", DECADE_FUNCTION_BODY)
    counts = run_sql(
        store,
        [ALBUMS, PERFORMERS],
        HIGH_VOLUME_DECADES_QUERY.format(decade=function),
        {"first_year": MIN_VALID_YEAR, "unknown": UNKNOWN, "above": above},
    )
    return store.table(HIGH_VOLUME_DECADES).rebuild(counts).read()


def rebuild_decade_sketches(store: Store) -> DataFrame:
    """Rebuild HLL sketches per release country and decade, and estimate distinct performers.

    Sketches merge without double-counting performers, so each country's ``all`` rollup row is
    computed from the stored sketches without rescanning the albums.
    """
    credited_albums = filter_albums_with_valid_year(store.read(ALBUMS)).dropna(
        subset="performer"
    )
    sketches = (
        credited_albums.filter(is_known(F.col("country")))
        .groupBy("country", decade_start(F.col("year")).alias("decade"))
        .agg(
            F.count("*").alias("album_count"),
            distinct_sketch(F.col("performer")).alias("sketch"),
        )
        .withColumn("decade", decade_label(F.col("decade")))
    )
    stored_sketches = store.table(DECADE_SKETCHES).rebuild(sketches).read()
    return (
        stored_sketches.withColumn("decade", F.explode(F.array("decade", F.lit("all"))))
        .groupBy("country", "decade")
        .agg(
            F.sum("album_count").alias("album_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("performers"),
        )
    )


def albums_by_decade_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count albums by release decade and performer country."""
    return rebuild_albums_by_decade(Store.scratch(spark, data_dir))


def albums_by_decade_country_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decade-country pairs with more than 250 albums, using Spark SQL."""
    return rebuild_busy_decades(Store.scratch(spark, data_dir))


def approx_performers_by_decade_country(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate distinct credited performers per release country, by decade and overall."""
    return rebuild_decade_sketches(Store.scratch(spark, data_dir))


def performer_albums_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's album count and share of the country total, per decade."""
    store = Store(spark, data_dir)
    counts = (
        count_by_performer_and_decade(store.read(ALBUMS), store.read(PERFORMERS))
        .filter(is_known(F.col("country")))
        .select("decade", F.col("name").alias("performer"), "country", "album_count")
    )
    return with_group_total(
        counts, ["decade", "country"], "album_count", "total"
    ).select(*counts.columns, (F.col("album_count") / F.col("total")).alias("share"))


def top_styles_by_decade(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each decade's top styles by album count, plus a total for the remaining styles."""
    store = Store(spark, data_dir)
    performers = store.read(PERFORMERS).select("name", known_styles().alias("styles"))
    counts = (
        count_by_performer_and_decade(store.read(ALBUMS), performers)
        .select("decade", F.explode("styles").alias("style"), "album_count")
        .groupBy("decade", "style")
        .agg(F.sum("album_count").alias("album_count"))
    )
    return top_k_with_others(counts, "decade", "style", "album_count", top)
