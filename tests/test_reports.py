"""Test reports on small synthetic edge cases against hand-calculated results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from keyloom.plans.registry import all_queries
from keyloom.plans.weather.tables import READINGS
from tests.support import assert_rows, write_tables

NAN, INF = math.nan, math.inf
NOON = datetime(2015, 1, 1, 12)
STATIONS = [("a", None, "FR"), ("b", None, "FR"), ("c", None, "fr"), ("d", None, None)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on only the given tables."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_reading(station="a", year=2014, month=3, day=1, hour=0, **measurements):
    return {
        **dict(zip(READINGS.key, (station, year, month, day, hour))),
        **measurements,
    }


def test_monthly_means_weight_readings_equally_and_skip_missing_values_per_column(
    report,
):
    readings = [
        make_reading(temperature=10, pressure=1000),
        make_reading(hour=24, temperature=20, pressure=NAN),
        make_reading("b", temperature=-999, pressure=1010),
        make_reading("b", hour=1, temperature=INF),
        make_reading(year=2013, month=6, pressure=0),
        *(make_reading(month=month, temperature=1) for month in (2, 7)),
        *(make_reading(station, temperature=1) for station in "cdz"),
    ]
    means_df = report(
        "weather_monthly_means", raw_weather_data=readings, weather_station=STATIONS
    )
    assert_rows(
        means_df, [("2013-06", None, 0.0), ("2014-03", -323.0, 1005.0)], ordered=True
    )


def test_country_means_by_reading_and_by_station(report):
    temperatures = [
        ("a", 60),
        ("a", 30),
        ("a", 60.5),
        ("b", -90),
        ("c", NAN),
        ("d", 1),
        ("z", 2),
    ]
    readings = [
        make_reading(station, hour=n, temperature=t)
        for n, (station, t) in enumerate(temperatures)
    ]
    assert_rows(
        report(
            "weather_country_monthly",
            raw_weather_data=readings,
            weather_station=STATIONS,
        ),
        [("FR", 2014, 3, 3, 2, 0.0, -22.5), ("Unknown", 2014, 3, 2, 2, 1.5, 1.5)],
    )


def test_daily_summary(report):
    measurements = [(-90, 1.5), (60, 0.25), (61, -0.1), (NAN, INF)]
    readings = [
        make_reading(hour=n, temperature=t, one_hour_precip=p)
        for n, (t, p) in enumerate(measurements)
    ]
    assert_rows(
        report(
            "weather_daily_summary",
            raw_weather_data=[*readings, make_reading(month=4, day=31)],
        ),
        [
            ("a", 2014, 3, 1, 4, -90.0, 60.0, -15.0, 1.75),
            ("a", 2014, 4, 31, 1, None, None, None, 0.0),
        ],
    )


def test_quality_report_accepts_boundary_values_and_nulls(report):
    readings = [
        make_reading(temperature=60, pressure=850, wind_direction=360, wind_speed=120),
        make_reading(year=2012, month=2, day=29, hour=23),
        make_reading(month=2, day=29, temperature=NAN),
        make_reading(hour=24, temperature=0, pressure=1100.5),
        make_reading(hour=1, temperature=-90.5, wind_direction=361, wind_speed=-1),
    ]
    assert_rows(
        report("weather_quality_report", raw_weather_data=readings),
        [("a", 5, 2, 2, 1, 1, 3, 1)],
    )


def test_anomalies_require_thirty_samples_and_z_score_above_three(report):
    series = {
        "a": [30, *[0] * 29],
        "few": [30, *[0] * 28, 99],
        "mild": [*[10] * 4, *[0] * 26],
        "flat": [5] * 30,
    }
    readings = [
        make_reading(station, day=n, temperature=t)
        for station, temps in series.items()
        for n, t in enumerate(temps)
    ]
    expected = [("a", 2014, 3, 0, 0, 30.0, 1.0, math.sqrt(29))]
    assert_rows(report("temperature_anomalies", raw_weather_data=readings), expected)


def test_interpolates_gaps_up_to_six_hours_across_midnight(report):
    observed = [(1, 21, 0), (1, 23, 99), (2, 3, 6), (2, 10, 1), (2, 24, 5)]
    readings = [
        make_reading(day=day, hour=hour, temperature=t) for day, hour, t in observed
    ]
    interpolated = [(1, 22, 1.0), (1, 23, 2.0), (2, 0, 3.0), (2, 1, 4.0), (2, 2, 5.0)]
    assert_rows(
        report("temperature_gap_fill", raw_weather_data=readings).drop(
            *READINGS.key[:3]
        ),
        [
            (1, 21, 0.0, False),
            (2, 3, 6.0, False),
            (2, 10, 1.0, False),
            *((*row, True) for row in interpolated),
        ],
    )


def test_ingest_preview_assigns_one_outcome_per_line(report):
    hours_and_temperatures = [(0, 9), (0, 0), (1, 5), (2, 0), (3, "x")]
    lines = [
        (
            line_id,
            "late" if line_id else "early",
            f"a,2014,3,1,{hour},{value},0,0,0,0,0,0,0",
        )
        for line_id, (hour, value) in enumerate(hours_and_temperatures)
    ]
    zeros = {name: 0 for name in READINGS.values if name != "sky_condition_text"}
    existing = [make_reading(hour=hour, **zeros) for hour in (0, 1)]
    assert_rows(
        report(
            "weather_ingest_preview", weather_lines=lines, raw_weather_data=existing
        ),
        [("early", 1, 0, 0, 0, 0, 1), ("late", 4, 1, 1, 1, 1, 0)],
    )


def test_wind_rose(report):
    winds = [
        (0, 999),
        (2, 22),
        (4, 360),
        (120, 23),
        (121, 0),
        (NAN, 0),
        (5, 361),
        (5, None),
    ]
    readings = [
        make_reading(hour=n, wind_speed=s, wind_direction=d)
        for n, (s, d) in enumerate(winds)
    ]
    assert_rows(
        report("sql_user_report", raw_weather_data=readings, weather_station=STATIONS),
        [
            ("FR", "calm", 1, 0.25, 0.0),
            ("FR", "N", 2, 0.5, 3.0),
            ("FR", "NE", 1, 0.25, 120.0),
        ],
    )


def test_performer_careers(report):
    years = {
        "Old": 1899,
        "b": 1900,
        "B": 1900,
        "C": 1907,
        "D": 1910,
        "E": 1910,
        "F": None,
    }
    albums = [
        *((title, "Ada", year) for title, year in years.items()),
        ("G", "Bo", 2000),
        ("H", "cy", 2000),
    ]
    assert_rows(
        report(
            "performer_careers", performers=[("Ada",), ("Bo",), ("Cy",)], albums=albums
        ),
        [
            ("Ada", 5, 1900, 1910, "B", 1900, 7),
            ("Bo", 1, 2000, 2000, "G", 2000, 0),
            ("Cy", 0, *[None] * 5),
        ],
    )


def test_date_audit(report):
    dates = {
        "same": ("1980", "1980-01"),
        "blank": (" ", None),
        "both": ("1900-02-29", "1980-13"),
        "back": ("2000-02-29", "2000"),
    }
    performers = [
        {"name": name, "born": born, "died": died}
        for name, (born, died) in dates.items()
    ]
    assert_rows(
        report("performer_date_audit", performers=performers),
        [
            ("both", "born_invalid", "1900-02-29", "1980-13-01"),
            ("both", "died_invalid", "1900-02-29", "1980-13-01"),
            ("back", "died_before_born", "2000-02-29", "2000-01-01"),
        ],
    )


def test_albums_after_death(report):
    performers = [
        {"name": n, "died": d}
        for n, d in (("Ada", "1990-12"), ("Bo", "1850"), ("Cy", "19xx"))
    ]
    albums = [
        ("A", "Ada", 1990),
        ("B", "Ada", 1991),
        ("C", "Bo", 1899),
        ("D", "Bo", 1900),
        ("E", "Cy", 2020),
    ]
    assert_rows(
        report("albums_after_death", performers=performers, albums=albums),
        [("B", "Ada", 1991, "1990-12-01", 1), ("D", "Bo", 1900, "1850-01-01", 50)],
    )


def test_lost_updates_include_keys_inserted_only_by_full_row_upserts(report):
    writes = [
        {
            "write_id": 1,
            "name": "Ada",
            "country": "Chile",
            "born": "1950",
            "changed": ["country"],
        },
        {
            "write_id": 2,
            "name": "Ada",
            "country": "Peru",
            "type": "Group",
            "changed": ["type"],
        },
        {"write_id": 3, "name": "New", "styles": ["Pop"], "changed": []},
        {"write_id": 4, "name": None, "country": "Peru", "changed": []},
    ]
    existing = [
        {"name": "Ada", "country": "Peru", "born": "1950"},
        {"name": "Bo", "country": "Peru"},
    ]
    assert_rows(
        report("upsert_lost_updates", performers=existing, performer_writes=writes),
        [
            ("Ada", "country", "Chile", "Peru"),
            ("Ada", "born", "1950", None),
            ("New", "styles", None, '["Pop"]'),
        ],
    )


def test_unmatched_credits(report):
    credits = ["Ada Lo", "LO, ada", "LO, ada", "band", "Ada Bo", "?!", None]
    albums = [(str(n), credit) for n, credit in enumerate(credits)]
    performers = zip(["Ada Lo", "Ada Lo Band", "Bo Band", "Al Band"])
    assert_rows(
        report("search_unmatched_credits", performers=performers, albums=albums),
        [
            ("LO, ada", 2, 2, "Ada Lo"),
            ("band", 1, 3, "Al Band"),
            ("Ada Bo", 1, 0, None),
            ("?!", 1, 0, None),
        ],
    )


def test_album_facets(report):
    albums = [
        ("Night-Night", "Ada", 2000, "", None, "Official"),
        ("A Night", "ada", 1899, "", None, None),
        *((title, "Ada", 2000, "Peru") for title in ("night", "Nights")),
    ]
    performers = [{"name": "Ada", "styles": ["Pop", "Pop", None]}]
    assert_rows(
        report("search_album_facets", performers=performers, albums=albums),
        [
            ("country", "", 2),
            ("status", "Official", 1),
            ("decade", "2000-2010", 1),
            ("style", "Pop", 1),
        ],
    )


def test_revisions_are_ordered_by_line_id_across_files(report):
    rates = [
        ("b", "1.0"),
        ("a", "2.0"),
        ("b", "5.0"),
        ("a", "5.00"),
        ("b", "x"),
        ("a", "7.5"),
        ("b", "4"),
    ]
    lines = [
        (n, file, f"1950,1,1,1.0,1,1.0,1,1,1,{rate},1,")
        for n, (file, rate) in enumerate(rates)
    ]
    assert_rows(
        report("unemployment_revisions", unemployment_lines=lines),
        [(1950, 4, 5.0, 4.0, 4.0, 7.5, 2)],
    )


def test_bursts_require_ten_minute_history_three_occurrences_and_over_triple_baseline(
    report,
):
    texts = {
        0: "love " * 10 + "hate " * 9,
        9: ":) " * 5,
        10: "love hate " * 3 + ":( :(",
        21: "love " * 3,
    }
    messages = [
        (n, 1, None, NOON + timedelta(minutes=n), text) for n, text in texts.items()
    ]
    assert_rows(
        report("keyword_bursts", messages=messages),
        [("hate", "2015-01-01 12:10:00", 3, 9), ("love", "2015-01-01 12:21:00", 3, 0)],
    )


def test_allowed_delay_threshold_is_inclusive(report):
    event_times = [
        None,
        *(NOON - timedelta(seconds=delay) for delay in (-0.000001, 0, 5, 5.000001)),
    ]
    delays_df = report(
        "message_delay_report",
        messages=[(n, 1, ts, NOON) for n, ts in enumerate(event_times)],
    )
    assert_rows(
        delays_df.filter("allowed_seconds <= 15"),
        [(1, 1, 4, 0.8), (5, 2, 3, 0.6), (15, 3, 2, 0.4)],
    )


def test_key_skew(report):
    albums = [
        (str(n), name, n % 2, "Peru")
        for n, name in enumerate(["Ada", "Ada", "Ada", "Bo", None])
    ]
    skew_df = report(
        "key_skew_report",
        albums=albums,
        performers=[],
        raw_weather_data=[],
        messages=[],
    )
    assert_rows(
        skew_df.filter("table_name IN ('albums', 'performers')"),
        [
            ("albums", "performer", 2, 2.0, 3, 0.75, 1),
            ("albums", "country,year", 2, 2.5, 3, 0.6, 0),
            ("performers", "country", 0, None, None, None, 0),
        ],
    )


def test_dangling_references(report):
    audit_df = report(
        "dangling_reference_audit",
        albums=[
            ("A", "Ada", 1, "Peru"),
            ("B", "ada", 1, ""),
            ("C", "ada"),
            ("D", None, 1, "peru"),
        ],
        performers=[("Ada", "Peru")],
        countries=[("Peru",)],
        raw_weather_data=[make_reading(sky_condition=12), make_reading("z")],
        weather_station=STATIONS,
        sky_condition_lookup=[],
    )
    assert_rows(
        audit_df,
        [
            ("albums.performer", 4, 1, 2, 1),
            ("albums.country", 4, 1, 2, 2),
            ("performers.country", 1, 0, 0, 0),
            ("raw_weather_data.weather_station", 2, 0, 1, 1),
            ("raw_weather_data.sky_condition", 2, 1, 1, 1),
        ],
    )
