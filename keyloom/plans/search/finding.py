"""Run search queries against the stored indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.arrays import as_set
from keyloom.functions.dates import decade_label
from keyloom.functions.text import word_terms
from keyloom.operators.search import Search, SearchSchema
from keyloom.plans.music.decades import MIN_VALID_YEAR
from keyloom.plans.music.discography import count_albums_by_credit
from keyloom.plans.music.tables import ALBUMS, PERFORMERS
from keyloom.plans.search.indexing import (
    ALBUM_SEARCH,
    PERFORMER_SEARCH,
    read_index,
    rebuild_index,
)
from keyloom.sources.store import Store

TITLE_SEARCHES = ("Night River", "Blue Night Live", "night", "Café")

OFFICIAL_BAND_NIGHTS = Search(
    words={"title": "Night", "performer": "Band"},
    exact={"country": "Veldora", "status": "Official"},
    ranges={"year": (1970, 2009)},
)

DEEP_DRIFT_SOLOISTS = Search(
    words={"styles": "Deep Drift"}, exact={"type": "Person", "country": "Veldora"}
)


def run_searches(
    store: Store, schema: SearchSchema, searches: Mapping[str, Search]
) -> DataFrame:
    """Return the rows matching each named search, with its name in a leading ``search`` column."""
    return schema.find(store.read(schema.table), read_index(store, schema), searches)


def find(store: Store, schema: SearchSchema, search: Search) -> DataFrame:
    """Return the stored rows matching a single search."""
    return run_searches(store, schema, {"": search}).drop("search")


def find_albums(store: Store, search: Search) -> DataFrame:
    """Search albums using the stored index."""
    return find(store, ALBUM_SEARCH, search)


def find_performers(store: Store, search: Search) -> DataFrame:
    """Search performers using the stored index."""
    return find(store, PERFORMER_SEARCH, search)


def album_facets(hits: DataFrame, performers: DataFrame) -> DataFrame:
    """Count albums per facet value for country, status, decade and performer style."""
    decade = F.when(F.col("year") >= MIN_VALID_YEAR, decade_label(F.col("year")))
    albums = hits.select(
        "country", "status", decade.alias("decade"), F.lit(1).alias("album_count")
    )
    by_style = (
        count_albums_by_credit(hits, "name")
        .join(performers, "name")
        .withColumns(
            {"facet": F.lit("style"), "value": F.explode(as_set(F.col("styles")))}
        )
    )
    return (
        albums.unpivot("album_count", None, "facet", "value")
        .unionByName(by_style.select("album_count", "facet", "value"))
        .dropna(subset="value")
        .groupBy("facet", "value")
        .agg(F.sum("album_count").alias("hits"))
    )


def search_album_titles(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = TITLE_SEARCHES
) -> DataFrame:
    """For each search string, return the albums whose title contains all of its terms."""
    store = Store.scratch(spark, data_dir)
    queries = {text: ALBUM_SEARCH.default_search(text) for text in searches}
    rebuild_index(store, ALBUM_SEARCH)
    return run_searches(store, ALBUM_SEARCH, queries).select(
        "search", "title", "performer", "year"
    )


def search_albums_fielded(
    spark: SparkSession, data_dir: str, search: Search = OFFICIAL_BAND_NIGHTS
) -> DataFrame:
    """Return the albums matching all of the term, exact-value and year-range filters."""
    store = Store.scratch(spark, data_dir)
    rebuild_index(store, ALBUM_SEARCH)
    return find_albums(store, search)


def search_performers_fielded(
    spark: SparkSession, data_dir: str, search: Search = DEEP_DRIFT_SOLOISTS
) -> DataFrame:
    """Return the performers matching both the terms (in any style) and the exact-value filters."""
    store = Store.scratch(spark, data_dir)
    rebuild_index(store, PERFORMER_SEARCH)
    return find_performers(store, search)


def search_album_facets(
    spark: SparkSession, data_dir: str, term: str = "Night"
) -> DataFrame:
    """Return facet counts for the albums whose title contains ``term``."""
    store = Store(spark, data_dir)
    title = F.col("title")
    has_term = title.contains(term) & F.array_contains(word_terms(title), term)
    return album_facets(store.read(ALBUMS).filter(has_term), store.read(PERFORMERS))
