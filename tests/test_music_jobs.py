"""Tests for music job results and store updates, on a catalogue small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom import Store
from keyloom.plans.music import (
    catalog,
    cleaning,
    decades,
    edits,
    layouts,
    migration,
    refresh,
)
from keyloom.plans.music.tables import (
    ALBUMS,
    ALBUMS_BY_COUNTRY,
    ALBUMS_BY_DECADE,
    DERIVED_TABLES,
    PERFORMER_WRITES,
    PERFORMERS,
    TOP_STYLES,
)
from keyloom.sources.lines import BULK_LINES
from keyloom.sources.loading import rejected_rows_spec
from tests.support import assert_rows, create_df, rows_by_file, to_tuples, write_tables

ARTISTS = [
    ("Ada", "France", None, "Person", "1950", None, ["Rock", "Pop"]),
    ("Bo", "", None, "Person", "1961-04", "2001", ["Rock", "Rock"]),
    ("Cy", None, None, "Group", "1970-05-06", "1999-12", ["Jazz", "Unknown"]),
    ("Di", "Unknown", None, "Group", " ", "2001", []),
    ("Ed", "USA", None, "Orchestra", "19xx", " ", ["Jazz"]),
    ("Flo", "\t", None, None, "1980-13", None, None),
]
RELEASES = [
    ("A1", "Ada", 1990, "USA"),
    ("A2", "Ada", 1999, "USA"),
    ("A3", "Ada", 2000, None),
    ("A4", "Ada", 1899, "USA"),
    ("B1", "Bo", 1900, ""),
    ("C1", "Cy", 1985, "USA"),
    ("K1", "Di", 1985, "USA"),
    ("Z1", "Zed", 1985, "USA"),
    ("M1", "Ed", None, "USA"),
]
ARTIST_CHANGES = [
    (1, "Zed", "Peru", None, "Group", None, None, ["Folk"]),
    (2, None),
    (2, None),
]


@pytest.fixture
def music(spark, tmp_path):
    folder = write_tables(
        tmp_path, performers=ARTISTS, albums=RELEASES, performer_writes=ARTIST_CHANGES
    )
    return Store(spark, folder)


def test_decade_jobs_use_performer_country_and_register_sql_function(spark, music):
    assert_rows(
        decades.rebuild_albums_by_decade(music),
        [("1900-1910", "", 1), ("1990-2000", "France", 2), ("2000-2010", "France", 1)],
    )
    busy_decades_df = decades.rebuild_busy_decades(music, above=1, function="era")
    assert_rows(busy_decades_df, [("1990-2000", "France", 2)])
    assert_rows(
        spark.sql("SELECT era(year) FROM albums WHERE title = 'A3'"), [("2000-2010",)]
    )


def test_cleaning_is_idempotent(spark, music):
    expected = [
        ("Ada", "France", "1950-01-01", None),
        ("Bo", "Unknown", "1961-04-01", "2001-01-01"),
        ("Cy", "Unknown", "1970-05-06", "1999-12-01"),
        ("Di", "Unknown", " ", "2001-01-01"),
        ("Ed", "USA", "19xx", " "),
        ("Flo", "Unknown", "1980-13-01", None),
    ]
    for _ in range(2):
        assert_rows(
            cleaning.clean_in_place(music).drop("gender", "type", "styles"), expected
        )
    root = music.folder.root
    assert_rows(cleaning.cleaning_change_log(spark, root), [])
    assert_rows(
        cleaning.distinct_death_dates(spark, root), [("1999-12-01",), ("2001-01-01",)]
    )


def test_rekeying_preserves_existing_rows_and_quarantines_null_keys(spark, music):
    existing_df = create_df(
        spark, ALBUMS_BY_COUNTRY.schema, [("Peru", 1970, "Earlier")]
    )
    music.table(ALBUMS_BY_COUNTRY).upsert(existing_df)
    for _ in range(2):
        titles = [row.title for row in layouts.rekey_albums(music).collect()]
        assert titles == ["B1", "Earlier", "A4", "C1", "K1", "Z1", "A1", "A2"]
        rejected_df = music.read(rejected_rows_spec(ALBUMS_BY_COUNTRY, ALBUMS)).select(
            "title", "reason"
        )
        assert_rows(rejected_df, [("A3", "null_country"), ("M1", "null_year")])


def test_write_with_null_name_is_quarantined_once(music):
    assert edits.apply_row_writes(music).count() == 7
    rejected_df = music.read(rejected_rows_spec(PERFORMERS, PERFORMER_WRITES))
    assert_rows(rejected_df.select("write_id", "reason"), [(2, "null_name")])


def test_migration_upserts_transformed_rows_into_target(spark, music, tmp_path):
    target = Store(spark, str(tmp_path / "target"), file_format="orc")
    target.table(PERFORMERS).upsert(
        create_df(spark, PERFORMERS.schema, [("Ada",), ("Local",)])
    )
    for _ in range(2):
        migrated_df = migration.migrate(
            music, target, lambda df: df.filter(F.col("type") == "Person")
        )
        expected = [("Ada", ["Pop", "Rock"]), ("Bo", ["Rock"]), ("Local", None)]
        assert_rows(migrated_df.select("name", "styles"), expected)
    assert_rows(music.read(PERFORMERS), ARTISTS)
    repaired_df = migration.reconcile(music, target)
    assert_rows(
        repaired_df, [(name, "missing", "") for name in ("Cy", "Di", "Ed", "Flo")]
    )
    assert_rows(migration.reconcile(music, target), [])


def test_interrupted_refresh_resumes_unfinished_jobs(music, monkeypatch):
    def rebuild_top_styles(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(refresh, "rebuild_top_styles", rebuild_top_styles)
        refresh.refresh(music, "monday")
    committed_files = [
        music.read(spec).inputFiles() for spec in (PERFORMERS, ALBUMS_BY_DECADE)
    ]
    assert not music.table(TOP_STYLES).exists()

    assert_rows(
        refresh.refresh(music, "monday"),
        [
            ("1900-1910", "", 1, 0),
            ("1980-1990", "Peru", 0, 1),
            ("1990-2000", "France", 2, 2),
            ("2000-2010", "France", 1, 1),
        ],
    )
    assert committed_files == [
        music.read(spec).inputFiles() for spec in (PERFORMERS, ALBUMS_BY_DECADE)
    ]
    assert all(music.table(spec).exists() for spec in DERIVED_TABLES)


def test_load_catalog_is_idempotent(spark, awkward_dir):
    store = Store.scratch(spark, awkward_dir)
    first_result = to_tuples(catalog.load_catalog(store, store.read(BULK_LINES)))
    performers_df = store.read(PERFORMERS)
    assert_rows(catalog.load_catalog(store, store.read(BULK_LINES)), first_result)
    assert_rows(store.read(PERFORMERS), performers_df)


@pytest.mark.usefixtures("many_partitions")
def test_export_is_globally_sorted_in_file_name_order(spark, sample_dir):
    files = rows_by_file(layouts.albums_sorted_export(spark, sample_dir))
    row_numbers = [row[0] for file in files for row in file]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))
