"""End-to-end CLI tests, from files on disk to stored tables. All input data is synthetic."""

from __future__ import annotations

import gzip
import inspect
import shlex
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from keyloom import Store
from keyloom.cli import main
from keyloom.cli.commands import COMMANDS
from keyloom.plans.messages.counters import (
    CAPTURED_FOLDER,
    KEYWORD_COUNTS,
    count_by_arrival,
)
from keyloom.plans.music.tables import ALBUMS, COUNTRIES, PERFORMERS
from keyloom.plans.registry import all_queries
from tests.support import assert_rows, to_tuples, write_tables


@pytest.fixture
def run(spark, store, tmp_path_factory):
    """Run a CLI command against the test store and return its saved output, if any."""

    def run_command(command):
        output = tmp_path_factory.mktemp("result") / "rows"
        store_args = [] if "--source" in command else ["--store", store.folder.root]
        main([*shlex.split(command), *store_args, "--output", str(output)])
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


def only_groups(performers):
    return performers.filter("type = 'Group'")


@pytest.mark.parametrize("name", COMMANDS)
def test_command_arguments_match_job_signature(name):
    job, *inputs = COMMANDS[name]
    inspect.signature(job).bind(**{source.parameter: None for source in inputs})


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*COMMANDS, *all_queries()) if f"`{name}`" not in readme
    ] == []


def test_catalog_csv_load_reports_search_and_migration(run, store, tmp_path):
    (tmp_path / "performers.csv").write_text(
        "Ada,France,,Person,,2001,['Pop']\nBo,,,Group,,,\n"
    )
    (tmp_path / "albums.csv").write_text(
        'Bo,"Blue, Night",1980,,,\nAda,"Blue, Night",1994,,,\nx\n'
    )
    (tmp_path / "countries.csv").write_text("France\n")
    assert_rows(
        run(f"load-catalog --csv {tmp_path}/*.csv"),
        [("performers", 2, 0, 0, 2), ("albums", 3, 1, 1, 1), ("countries", 1, 0, 0, 1)],
    )
    assert_rows(run("sql --text 'SELECT line FROM albums_rejected_lines'"), [("x",)])
    assert_rows(run("albums-by-decade"), [("1990-2000", "France", 1)])
    run("clean-performers")
    assert_rows(run("query --name distinct_death_dates"), [("2001-01-01",)])
    assert_rows(
        run("query --name performer_long_tail --settings top=0"), [("Ada", 1, 1.0)]
    )
    unused_data = run("unused-paths").filter("path LIKE '%/data/%'")
    assert_rows(unused_data.select("table_name"), [("performers",)])
    assert run("repartition --table albums --partitions 4").count() == 1
    run("index-albums")
    assert (
        run("find-albums --words 'title=Night Blue' --ranges year=1991..1999").count()
        == 1
    )
    migrated_df = run(
        f"migrate-performers --source {store.folder.root} --target {tmp_path}/far "
        f"--target-format orc --target-options compression=zlib --transform {__name__}:only_groups"
    )
    assert_rows(
        migrated_df.select("name", "country", "styles"), [("Bo", "Unknown", [])]
    )


def test_unemployment_load_skips_headers_and_keeps_latest_version(run, tmp_path):
    for file_name, rate in (("1.csv", 7.5), ("2.csv", 9.5)):
        (tmp_path / file_name).write_text(
            f"Year,Rest\n1950,9,8,1.0,7,2.0,6,5,4,{rate},3,note\n"
        )
    run(f"load-unemployment --csv {tmp_path}/*.csv")
    assert_rows(
        run("query --name unemployment_records").select("report_line"),
        [("Year(1950), unemployment % : 9.5, footnotes: ",)],
    )


def test_scheduled_stream_processes_only_new_data(run, store, tmp_path):
    folder = write_tables(
        tmp_path / "landing", messages=[(1, 1, None, datetime(2024, 1, 1), ":)")]
    )
    for _ in range(2):
        run(f"count-keywords --landing {folder}")
        assert_rows(store.read(KEYWORD_COUNTS), [("joy", "2024-01-01 00:00:05", 1)])


def test_compressed_exports_load_and_missing_file_leaves_store_unchanged(
    run, store, tmp_path
):
    exports = {
        "performers": b"Ada,,,,,,",
        "albums": b"Ada,One,,,,",
        "countries": b"Peru\na,b",
    }
    for name, content in exports.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(content))
    load_counts = [("performers", 1, 0, 0, 1), ("albums", 1, 0, 0, 1)]
    assert_rows(
        run(f"load-catalog --csv {tmp_path}/*.gz"),
        [*load_counts, ("countries", 2, 1, 0, 1)],
    )
    with pytest.raises(FileNotFoundError, match="performers.csv"):
        run(f"load-catalog --csv {tmp_path}/[ac]*.gz")
    assert store.read(PERFORMERS).count() == 1
    reload_summary_df = run(f"load-catalog --csv {tmp_path}/[ap]*.gz --allow-empty")
    assert_rows(reload_summary_df, [*load_counts, ("countries", 0, 0, 0, 1)])


def test_catalog_export_round_trips(spark, run, store, tmp_path):
    tables = {
        "performers": [
            ('\ufeffA "B"', "x,y", None, None, None, None, ["it's", "", "it's"])
        ],
        "albums": [(" One ", None, -5, None, None, None)],
        "countries": [("\ufeffPeru",)],
    }
    source = write_tables(
        tmp_path / "source",
        **{**tables, "countries": [("a\nb",), *tables["countries"]]},
    )
    run(f"export-catalog --source {source} --target {tmp_path}/out")
    run(f"load-catalog --csv {next(tmp_path.glob('out/catalog_exports/*/'))}/*.csv")
    for spec in (PERFORMERS, ALBUMS, COUNTRIES):
        assert_rows(store.read(spec), tables[spec.name])
    target = Store(spark, f"{tmp_path}/out")
    rejected_rows = [
        row for spec in target.written_tables() for row in to_tuples(target.read(spec))
    ]
    assert rejected_rows == [("a\nb", "line_break")]


def test_report_supports_udfs_and_is_preserved_on_query_failure(run, store):
    write_tables(Path(store.folder.root), countries=[("Peru",), ("Chile",)])
    command = (
        "store-report --table sizes --key name --functions 'twice(n int)=2 * n' --text"
    )
    expected = [("Peru", 8), ("Chile", 10)]
    assert_rows(
        run(f"{command} 'SELECT name, twice(length(name)) size FROM countries'"),
        expected,
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run(f"{command} 'SELECT name, int(name) size FROM countries'")
    assert_rows(run("sql --text 'SELECT * FROM sizes'"), expected)


def test_migration_with_new_key_is_idempotent(spark, run, tmp_path):
    albums = [("B", "Ada", 1990), ("A", "Ada", 1990), ("C", None, 1991)]
    source = write_tables(tmp_path / "source", albums=albums, countries=[("Peru",)])
    for _ in range(2):
        summary_df = run(
            f"migrate --source {source} --target {tmp_path}/far --keys albums=performer,year"
        )
        totals = summary_df.select("table_name", "stored", "set_aside").distinct()
        assert_rows(totals, [("albums", 1, 2), ("countries", 1, 0)])
    target = Store(spark, f"{tmp_path}/far")
    migrated_df, rejected_df, _ = map(target.read, target.written_tables())
    assert_rows(migrated_df.select("title"), [("A",)])
    assert_rows(
        rejected_df.select("title", "reason"),
        [("B", "repeated_key"), ("C", "null_performer")],
    )


def test_csv_files_are_ingested_once_regardless_of_compression(run, tmp_path):
    def build_csv(*temperatures):
        return "".join(
            f"s,2014,3,1,0,{value},0,0,0,0,0,0,0\n" for value in temperatures
        ).encode()

    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_bytes(build_csv(1, "bad", 2))
    run(f"follow-csv --folder {landing_dir}")
    (landing_dir / "a.csv").write_bytes(build_csv(9))
    (landing_dir / "b.csv.gz").write_bytes(gzip.compress(build_csv(1, "bad", 2)))
    run(f"follow-csv --folder {landing_dir}")
    assert_rows(
        run("account-for-csv"),
        [("a.csv", 1, 0, None, 0, None), ("b.csv", 3, 1, 2, 1, 2.0)],
    )


def test_raw_messages_keep_ingestion_timestamps_and_match_keyword_counts(
    spark, run, store, tmp_path
):
    landing_dir, snapshots = tmp_path / "drop", []
    landing_dir.mkdir()
    for name, content in (
        ("1.txt", b"love :)\n\n love \n"),
        ("2.txt.gz", gzip.compress(b"love :)")),
    ):
        (landing_dir / name).write_bytes(content)
        run(f"capture-messages --folder {landing_dir}")
        archive_df = spark.read.parquet(store.folder.path(CAPTURED_FOLDER))
        snapshots.append(to_tuples(archive_df))
    texts, timestamps = zip(*sorted(snapshots[1]))
    assert texts == ("", " love ", "love :)", "love :)") and set(snapshots[0]) < set(
        snapshots[1]
    )
    age = datetime.now(timezone.utc).replace(tzinfo=None) - min(timestamps)
    assert timedelta(0) < age < timedelta(minutes=10)
    assert_rows(store.read(KEYWORD_COUNTS), count_by_arrival(archive_df))
