"""Tests for reruns and incremental loads of synthetic readings, labour statistics and counters."""

from __future__ import annotations

import pytest

from keyloom import KeyedTable, Store
from keyloom.plans.labour.editions import TABLE_COLUMNS, load_unemployment
from keyloom.plans.labour.reports import unemployment_high_years, unemployment_records
from keyloom.plans.labour.tables import RATE
from keyloom.plans.messages.counters import backfill_keyword_counts
from keyloom.plans.weather.archive import archive_readings
from keyloom.plans.weather.ingest import ingest_readings, load_stations
from keyloom.plans.weather.labels import relabel_sky
from keyloom.plans.weather.layouts import READINGS_BY_COUNTRY_DAY, rekey_readings
from keyloom.plans.weather.means import refresh_monthly_means, weather_monthly_means
from keyloom.plans.weather.seasons import FRENCH_SPRING
from keyloom.plans.weather.tables import READINGS
from keyloom.sources.lines import read_lines
from keyloom.sources.loading import rejected_lines_spec, rejected_rows_spec
from tests.support import assert_rows, lines, rows_by_file, to_tuples, write_tables


def make_reading_csv_line(month, hour, temperature, sky_condition="0.0"):
    return f"fr1,2014,{month},01,{hour},{temperature},-4.0,1000.0,290.0,6.0,{sky_condition},0.0,0.0"


@pytest.fixture
def weather(spark, store):
    load_stations(store, lines(spark, "fr1,,FR,,,48.5,2.25,"))
    return store


def test_ingest_stores_readings_newest_first_and_is_idempotent(spark, weather):
    batch_df = lines(
        spark,
        make_reading_csv_line(3, 0, 1, "2.9"),
        make_reading_csv_line(4, 0, 2, "11.0"),
        "cut,short",
    )
    for _ in range(2):
        (file_rows,) = rows_by_file(ingest_readings(weather, batch_df))
        labelled_rows = [(row[2], row[10], row[11]) for row in file_rows]
        assert labelled_rows == [
            (4, 11, None),
            (3, 2, "Two oktas - 2/10 - 3/10, or FEW"),
        ]
        assert_rows(
            weather.read(rejected_lines_spec(READINGS)).select("line"), [("cut,short",)]
        )


def test_incremental_load_corrects_means_and_preserves_earlier_loads(spark, weather):
    ingest_readings(
        weather,
        lines(
            spark,
            make_reading_csv_line(3, 0, 10),
            make_reading_csv_line(6, 0, 25),
            make_reading_csv_line(7, 0, 30),
        ),
    )
    refresh_monthly_means(
        weather,
        lines(spark, make_reading_csv_line(3, 1, 20), make_reading_csv_line(3, 2, 99)),
    )
    for _ in range(2):
        assert_rows(
            refresh_monthly_means(
                weather, lines(spark, make_reading_csv_line(3, 2, 30))
            ),
            [("2014-03", 3, 2, 20.0, 1000.0), ("2014-06", 1, 0, 25.0, 1000.0)],
        )


def test_stored_means_match_report_after_refresh_or_ingest(spark, weather):
    for load, temperature in ((refresh_monthly_means, 20.0), (ingest_readings, 10.0)):
        load(weather, lines(spark, make_reading_csv_line(3, 0, temperature)))
        stored_df = weather.read(FRENCH_SPRING.means_table).drop(
            "readings", "from_lines"
        )
        for means_df in (stored_df, weather_monthly_means(spark, weather.folder.root)):
            assert_rows(means_df, [("2014-03", temperature, 1000.0)])


def test_rejected_lines_are_deduplicated_across_overlapping_loads(
    spark, weather, tmp_path
):
    (tmp_path / "a.csv").write_text(make_reading_csv_line(3, 0, 1))
    (tmp_path / "b.csv").write_text(f"{make_reading_csv_line(3, 1, 1)}\ncut,short")
    for pattern in ("b.csv", "*.csv"):
        ingest_readings(weather, read_lines(spark, f"{tmp_path}/{pattern}"))
    assert_rows(
        weather.read(rejected_lines_spec(READINGS)).select("file_name", "line_id"),
        [("b.csv", 2)],
    )


def test_interrupted_archiving_preserves_live_and_archived_rows(
    spark, weather, monkeypatch
):
    archive = Store.scratch(spark)
    ingest_readings(archive, lines(spark, make_reading_csv_line(1, 0, 1)))
    ingest_readings(
        weather,
        lines(spark, make_reading_csv_line(2, 0, 2), make_reading_csv_line(3, 0, 3)),
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "remove")
        archive_readings(weather, archive, 2014, 3)
    assert weather.read(READINGS).count() == 2
    expected = [("archive", 1), ("archive", 2), ("live", 3)]
    for _ in range(2):
        assert_rows(
            archive_readings(weather, archive, 2014, 3).select("location", "month"),
            expected,
        )


def test_archiving_rejects_paths_equivalent_to_source(spark, weather):
    ingest_readings(weather, lines(spark, make_reading_csv_line(2, 0, 2)))
    before = to_tuples(weather.read(READINGS))
    root = weather.folder.root
    for path in (root, f"{root}/", f"file:{root}", f"file://{root}/other/.."):
        with pytest.raises(ValueError, match="another store"):
            archive_readings(weather, Store(spark, path), 2015)
    assert before and to_tuples(weather.read(READINGS)) == before


def test_archiving_into_symlink_to_source_deletes_nothing(spark, weather, tmp_path):
    ingest_readings(weather, lines(spark, make_reading_csv_line(2, 0, 2)))
    before = to_tuples(weather.read(READINGS))
    symlink = tmp_path / "link"
    symlink.symlink_to(weather.folder.root)
    with pytest.raises(RuntimeError, match="nothing was removed"):
        archive_readings(weather, Store(spark, str(symlink)), 2015)
    assert before and to_tuples(weather.read(READINGS)) == before


def test_archiving_preserves_concurrent_update(spark, weather, monkeypatch):
    archive = Store.scratch(spark)
    original_read_around = KeyedTable.read_around
    ingest_readings(weather, lines(spark, make_reading_csv_line(2, 0, 2)))

    def update_then_read(table, keys):
        monkeypatch.undo()
        ingest_readings(weather, lines(spark, make_reading_csv_line(2, 0, 7)))
        return original_read_around(table, keys)

    monkeypatch.setattr(KeyedTable, "read_around", update_then_read)
    with pytest.raises(RuntimeError, match="nothing was removed"):
        archive_readings(weather, archive, 2015)
    assert_rows(
        archive_readings(weather, archive, 2015).select("location"), [("archive",)]
    )
    assert_rows(archive.read(READINGS).select("temperature"), [(7.0,)])


def test_backfill_stores_reported_labels_and_preserves_other_columns(
    spark, awkward_dir
):
    store = Store.scratch(spark, awkward_dir)
    before_df = store.read(READINGS)
    reported_df = relabel_sky(store, {9: "Fog", 12: "Patches"}).drop("changed")
    after_df = store.read(READINGS)
    assert_rows(after_df.select(reported_df.columns), reported_df)
    assert_rows(
        after_df.drop("sky_condition_text"), before_df.drop("sky_condition_text")
    )


def test_every_reading_is_rekeyed_or_quarantined(spark, awkward_dir):
    store = Store.scratch(spark, awkward_dir)
    for _ in range(2):
        stored_df = rekey_readings(store).drop("country_code")
        rejected_df = store.read(
            rejected_rows_spec(READINGS_BY_COUNTRY_DAY, READINGS)
        ).drop("reason")
        assert_rows(stored_df.unionByName(rejected_df), store.read(READINGS))


def test_keyword_count_backfill_is_idempotent(spark, awkward_dir):
    store = Store.scratch(spark, awkward_dir)
    first_result = to_tuples(backfill_keyword_counts(store, until="2015-01-01"))
    assert first_result
    assert_rows(
        backfill_keyword_counts(store, until="2015-01-01 00:00:00"), first_result
    )


def test_positional_and_named_labour_column_mappings_match(spark, store):
    fields = ["1950", "9", "8", "1.5", "7", "2.5", "6", "5", "4", "3.5", "3", "note"]
    positional_df = load_unemployment(store, lines(spark, "header", ",".join(fields)))
    reversed_df = lines(spark, "header", ",".join(fields[::-1]))
    assert positional_df.count() == 1
    assert_rows(
        load_unemployment(store, reversed_df, columns=TABLE_COLUMNS[::-1]),
        positional_df,
    )


def test_high_years_exclude_threshold_null_and_nan_rates(spark, tmp_path):
    rates = [9.9, 8.0, None, float("nan"), 8.5]
    rows = [{"year": 2000 - offset, RATE: rate} for offset, rate in enumerate(rates)]
    high_years_df = unemployment_high_years(
        spark, write_tables(tmp_path, unemployment_stats=rows)
    )
    assert_rows(high_years_df, [(1996, 8.5), (2000, 9.9)], ordered=True)


def test_typed_records_fail_on_missing_column(spark, tmp_path):
    spark.range(1).toDF("year").write.parquet(
        str(tmp_path / "unemployment_stats.parquet")
    )
    with pytest.raises(ValueError, match="no column for civil_non_institutional_count"):
        unemployment_records(spark, str(tmp_path))
