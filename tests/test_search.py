"""Tests for search queries and incremental index maintenance."""

from __future__ import annotations

import pytest

from keyloom import KeyedTable, Store, runtime
from keyloom.operators.search import Search
from keyloom.plans.music.edits import apply_row_writes
from keyloom.plans.music.tables import PERFORMERS
from keyloom.plans.search.finding import (
    find_albums,
    find_performers,
    search_performers_fielded,
)
from keyloom.plans.search.indexing import (
    ALBUM_SEARCH,
    PERFORMER_SEARCH,
    index_pending_writes,
    index_performers,
    read_index,
    rebuild_index,
    update_index,
)
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    rows_by_file,
    write_tables,
)

RELEASES = [
    ("Night's Edge", "A Band", 999),
    ("Night Night", None, 1970),
    ("Nightfall", None, -5),
]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    store = Store(
        spark, write_tables(tmp_path_factory.mktemp("albums"), albums=RELEASES)
    )
    rebuild_index(store, ALBUM_SEARCH)
    return store


@pytest.mark.parametrize(
    ("search", "titles"),
    [
        (Search(words={"title": "Night"}), ["Night's Edge", "Night Night"]),
        (Search(words={"title": "Edge, Night! Night"}), ["Night's Edge"]),
        (Search(words={"title": "night"}), []),
        (Search(words={"title": "Band"}), []),
        (Search(ranges={"year": (-10, 1000)}), ["Night's Edge", "Nightfall"]),
        (Search(exact={"year": 1970}, ranges={"year": (1970, 1970)}), ["Night Night"]),
    ],
)
def test_search_returns_matching_albums(indexed, search, titles):
    assert_rows(find_albums(indexed, search).select("title"), zip(titles))


@pytest.mark.parametrize(
    "search",
    [
        Search(words={"title": "?!"}),
        Search(words={"status": "x"}),
        Search(exact={"quality": "x"}),
    ],
)
def test_unsupported_search_raises_value_error(indexed, search):
    with pytest.raises(ValueError):
        find_albums(indexed, search)


def test_index_is_written_in_sorted_segments_without_shuffling_entries(
    spark, tmp_path, monkeypatch
):
    albums = [(f"Night {n}", f"Band {n % 7}", 1970) for n in range(2_000)]
    store = Store(spark, write_tables(tmp_path, albums=albums))
    albums_df = store.read(ALBUM_SEARCH.table)
    write_plans = []
    original_writer = store.writer
    monkeypatch.setattr(
        runtime, "SORT_BYTES", runtime.estimate_file_bytes(albums_df) // 4
    )
    monkeypatch.setattr(
        store,
        "writer",
        lambda df: write_plans.append(get_physical_plan(df)) or original_writer(df),
    )
    index_df = rebuild_index(store, ALBUM_SEARCH)
    assert (
        "Generate" in write_plans[0]
        and "Exchange" not in write_plans[0].partition("Generate")[0]
    )
    assert_rows(index_df, ALBUM_SEARCH.entries(albums_df))
    segments = [
        [(term, field) for field, term, _ in rows] for rows in rows_by_file(index_df)
    ]
    assert len(segments) == 5 and all(
        segment == sorted(segment) for segment in segments
    )


def test_incremental_update_matches_rebuild_without_rewriting_index(spark, awkward_dir):
    store = Store.scratch(spark, awkward_dir)
    original_files = index_performers(store).inputFiles()
    index_pending_writes(store)
    rebuilt_df = PERFORMER_SEARCH.entries(apply_row_writes(store))
    assert_rows(read_index(store, PERFORMER_SEARCH), rebuilt_df)
    assert store.read(PERFORMER_SEARCH.index).inputFiles() == original_files
    assert_rows(index_pending_writes(store), [])


def test_reverting_update_clears_index_changes(spark, store):
    def upsert_style(style):
        updates_df = create_df(
            spark, PERFORMERS.schema, [{"name": "Ada", "styles": [style]}]
        )
        return store.table(PERFORMERS).upsert(updates_df).read()

    def count_matches(style):
        return find_performers(store, Search(words={"styles": style})).count()

    upsert_style("Rock")
    index_performers(store)
    update_index(store, PERFORMER_SEARCH, upsert_style("Jazz"))
    assert (count_matches("Rock"), count_matches("Jazz")) == (0, 1)
    update_index(store, PERFORMER_SEARCH, upsert_style("Rock"))
    assert (count_matches("Rock"), count_matches("Jazz")) == (1, 0)
    assert_rows(store.read(PERFORMER_SEARCH.index_changes), [])


def test_search_query_builds_index_for_all_fields(spark, tmp_path, monkeypatch):
    store = Store.scratch(spark, write_tables(tmp_path, performers=[("Ada", "Peru")]))
    monkeypatch.setattr(Store, "scratch", lambda *_: store)
    search_performers_fielded(spark, str(tmp_path))
    assert find_performers(store, Search(exact={"country": "Peru"})).count() == 1


@pytest.mark.parametrize("step", ["rebuild", "truncate"])
def test_failed_rebuild_leaves_index_consistent(spark, store, monkeypatch, step):
    def upsert_style(style):
        updates_df = create_df(
            spark, PERFORMERS.schema, [{"name": "Ada", "styles": [style]}]
        )
        return store.table(PERFORMERS).upsert(updates_df).read()

    upsert_style("Rock")
    index_performers(store)
    update_index(store, PERFORMER_SEARCH, upsert_style("Jazz"))
    upsert_style("Soul")
    monkeypatch.delattr(KeyedTable, step)
    with pytest.raises(AttributeError):
        index_performers(store)
    styles_df = (
        read_index(store, PERFORMER_SEARCH).filter("field = 'styles'").select("term")
    )
    assert_rows(styles_df, [("Jazz" if step == "rebuild" else "Soul",)])
