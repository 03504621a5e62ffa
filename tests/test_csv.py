"""Tests for parsing CSV lines into typed rows and rejects. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.plans.music.catalog import ALBUMS_CSV, PERFORMERS_CSV
from keyloom.runtime import setting
from keyloom.sources.csv import PlainCsv, decimal, integer, text
from keyloom.sources.lines import read_lines
from tests.support import assert_rows, lines, to_tuples

PLAIN_CSV = PlainCsv(
    {"n": integer(), "x": decimal(6, "float", cut_to="int"), "note": text().optional()}
)


def test_read_lines_preserves_order_across_splits_and_compressed_files(spark, tmp_path):
    csv_lines = [f"line {line_no}" for line_no in range(900)]
    (tmp_path / "a.csv").write_text("\n".join(csv_lines) + "\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"packed\r\n\r\nend"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1024"):
        rows = sorted(to_tuples(read_lines(spark, str(tmp_path))))
    assert [row[1:] for row in rows] == [
        *(("a.csv", line, line_no) for line_no, line in enumerate(csv_lines, 1)),
        *(
            ("b.csv", line, line_no)
            for line_no, line in enumerate(["packed", "", "end"], 1)
        ),
    ]
    assert len({row[0] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "path", ["in put", "in put/", "in put/*.gz", "in put/a+b %41.csv.gz"]
)
def test_file_name_is_consistent_across_path_forms(spark, tmp_path, path):
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "a+b %41.csv.gz").write_bytes(gzip.compress(b"x"))
    assert_rows(
        read_lines(spark, f"{tmp_path}/{path}").select("file_name"), [("a+b %41.csv",)]
    )


def test_skips_headers_of_same_named_files_in_different_directories(spark, tmp_path):
    for folder, value in (("old", 1), ("new", 2)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "figures.csv").write_text(f"0\n{value}\n")
    df = PlainCsv({"n": integer()}, header=True).rows(
        read_lines(spark, f"{tmp_path}/*/*.csv")
    )
    assert_rows(df.select("n"), [(1,), (2,)])


def test_plain_csv_parses_or_rejects_every_line(spark):
    lines_df = lines(
        spark, "1,2.9", "-1,-2.9,", '1,0,"a,b"', "", "1", "1.0,2", "1,2 ", "1,2\n"
    )
    assert_rows(
        PLAIN_CSV.rows(lines_df).drop("file_name"),
        [(1, 1, 2, None), (2, -1, -2, None), (3, 1, 0, '"a')],
    )
    assert_rows(
        PLAIN_CSV.rejects(lines_df).select("line_id", "reason", "field_no"),
        [
            (4, "too_few_fields", 2),
            (5, "too_few_fields", 2),
            (6, "bad_integer", 1),
            (7, "bad_decimal", 2),
            (8, "bad_decimal", 2),
        ],
    )


def test_strict_mode_fails_even_if_invalid_column_is_not_selected(spark):
    assert PLAIN_CSV.rows(lines(spark, "1,2"), strict=True).count() == 1
    with pytest.raises(Exception, match="bad line 2 in input.csv: 1,x"):
        PLAIN_CSV.rows(lines(spark, "1,2", "1,x"), strict=True).select("n").count()


def test_quoted_csv_rejects_report_first_error(spark):
    malformed_df = lines(
        spark, 'p,"open,1,,,', "p,t,1", "p,t,1,,,,", 'p,"",1,,,', "p,t,one,,,"
    )
    assert_rows(
        ALBUMS_CSV.rejects(malformed_df).select("line_id", "reason", "field_no"),
        [
            (1, "bad_quoting", 2),
            (2, "too_few_fields", 4),
            (3, "too_many_fields", 7),
            (4, "empty_key", 2),
            (5, "bad_integer", 3),
        ],
    )


TEXT = st.text(" ,\"'[]\\\né", min_size=1, max_size=6)
PERFORMER = st.tuples(
    TEXT, *[st.none() | TEXT] * 5, st.none() | st.lists(TEXT | st.just(""))
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(PERFORMER, min_size=10, max_size=20))
def test_csv_writer_output_round_trips(spark, performers):
    def to_csv_line(performer):
        *fields, styles = performer
        entries = ", ".join(
            "'" + style.replace("'", "''") + "'" for style in styles or []
        )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            [*fields, None if styles is None else f"[{entries}]"]
        )
        return buffer.getvalue().removesuffix("\r\n")

    parsed_df = PERFORMERS_CSV.rows(lines(spark, *map(to_csv_line, performers)))
    assert_rows(parsed_df.drop("line_id", "file_name"), performers)
