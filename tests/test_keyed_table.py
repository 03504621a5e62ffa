"""Tests for the key-value semantics and atomic writes of keyed tables."""

from __future__ import annotations

import dataclasses
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom import Load, Store, TableSpec, runtime
from keyloom.plans.music.tables import COUNTRIES
from keyloom.runtime import setting
from keyloom.sources.catalog import register_namespace
from keyloom.sources.files import Folder
from keyloom.sources.records import bind_schema, create_literal_df
from keyloom.sources.versions import latest_version, publish_version
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    rows_by_file,
    write_tables,
)

PAIRS_SPEC = TableSpec("pairs", {"k": "int", "a": "string", "b": "string"}, key=("k",))
COUNTS_SPEC = TableSpec("counts", {"k": "int", "n": "bigint"}, key=("k",))
SERIES_SPEC = TableSpec(
    "series", {"k": "int", "t": "int"}, key=("k", "t"), descending=("t",)
)
SEQUENCED_SCHEMA = f"{PAIRS_SPEC.schema}, seq int"


@pytest.fixture(params=[1, 4], ids=["whole", "partitioned"])
def pairs(request, spark, store):
    table = store.table(dataclasses.replace(PAIRS_SPEC, partitions=request.param))
    return table.rebuild(
        create_df(spark, PAIRS_SPEC.schema, [(1, "x", "y"), (9, "far", None)])
    )


def test_upsert_keeps_latest_row_including_nulls(spark, pairs):
    pairs.upsert(
        create_df(spark, SEQUENCED_SCHEMA, [(1, "r", None, 2), (1, "p", "q", 1)]),
        latest_by="seq",
    )
    assert_rows(pairs.read(), [(1, "r", None), (9, "far", None)])


def test_upsert_columns_preserves_other_columns(spark, pairs):
    pairs.upsert_columns(create_df(spark, "k int, a string", [(1, None), (2, "z")]))
    assert_rows(pairs.read(), [(1, None, "y"), (2, "z", None), (9, "far", None)])


def test_replace_removes_stale_and_duplicate_keys(spark, pairs):
    pairs.replace(
        create_df(
            spark, PAIRS_SPEC.schema, [(2, "m", "n"), (2, "m", "n"), (2, "a", "n")]
        )
    )
    assert_rows(pairs.read(), [(2, "m", "n")])


def test_deletes_are_applied_before_upserts(spark, pairs):
    deletes_df = create_df(spark, "k int", [(1,), (9,)])
    pairs.apply_changes(
        deletes_df, upserted=create_df(spark, PAIRS_SPEC.schema, [(9, "back", None)])
    )
    assert_rows(pairs.read(), [(9, "back", None)])


def test_upsert_resolves_columns_by_name(spark, pairs):
    reordered_schema = {"b": "string", "k": "bigint", "a": "string"}
    pairs.upsert(create_literal_df(spark, reordered_schema, [("B", 1, "A")]))
    assert_rows(pairs.read(), [(1, "A", "B"), (9, "far", None)])


@pytest.mark.parametrize("write", ["rebuild", "replace", "upsert", "upsert_columns"])
def test_null_key_fails_write_and_leaves_table_unchanged(spark, pairs, write):
    with pytest.raises(Exception, match="null key column k in pairs"):
        getattr(pairs, write)(
            create_df(spark, PAIRS_SPEC.schema, [(1, "new", None), (None, "a", "b")])
        )
    assert_rows(pairs.read(), [(1, "x", "y"), (9, "far", None)])


def test_reads_have_snapshot_isolation(spark, pairs):
    snapshot_df = pairs.read()
    pairs.upsert(create_df(spark, PAIRS_SPEC.schema, [(1, "new", None)])).truncate()
    assert_rows(snapshot_df, [(1, "x", "y"), (9, "far", None)])
    assert_rows(pairs.read(), [])


def test_counters_are_idempotent_per_load_and_keep_zeros_by_default(spark, store):
    table = store.table(COUNTS_SPEC).add(
        create_df(spark, COUNTS_SPEC.schema, [(1, 5), (2, 4), (3, 0)])
    )
    delta_df = create_df(spark, COUNTS_SPEC.schema, [(1, 1), (1, 2), (2, -4)])
    for load in (Load("feed", 3), Load("feed", 3), Load("feed", 2)):
        assert_rows(table.add(delta_df, load).read(), [(1, 8), (2, 0), (3, 0)])
    assert_rows(
        table.add(delta_df, Load("other"), drop_zeros=True).read(), [(1, 11), (2, -4)]
    )


def test_version_column_prevents_stale_overwrite(spark, store):
    spec = TableSpec(
        "versioned", {**PAIRS_SPEC.columns, "seq": "int"}, key=("k",), version="seq"
    )
    table = store.table(spec).upsert(
        create_df(spark, SEQUENCED_SCHEMA, [(1, "new", None, 5)])
    )
    table.upsert(
        create_df(spark, SEQUENCED_SCHEMA, [(1, "old", None, 4), (2, "only", None, 1)])
    )
    assert_rows(table.read(), [(1, "new", None, 5), (2, "only", None, 1)])


def test_write_rewrites_only_affected_partitions(spark, store):
    table = store.table(COUNTS_SPEC).rebuild(
        spark.range(40).selectExpr("id AS k", "1 AS n")
    )
    before = set(table.repartition(8).read().inputFiles())
    single_key_df = create_df(spark, COUNTS_SPEC.schema, [(3, 1)])
    after = set(table.add(single_key_df).read().inputFiles())
    assert len(before) == 8 and len(after - before) == len(before - after) == 1
    assert set(table.read_around(single_key_df).inputFiles()) == after - before
    assert_rows(table.read(), [(key, 2 if key == 3 else 1) for key in range(40)])
    *folders, first_version, second_version = table.unused_paths()
    assert first_version.endswith("1.json") and second_version.endswith("2.json")
    assert len(folders) == 2 and not any(
        folder in path for folder in folders for path in after
    )


def test_large_table_is_partitioned_by_size_to_limit_rewrites(spark, tmp_path):
    table = Store(spark, str(tmp_path), partition_bytes=20_000).table(COUNTS_SPEC)
    before = set(
        table.rebuild(spark.range(40_000).selectExpr("id AS k", "id AS n"))
        .read()
        .inputFiles()
    )
    after = set(
        table.upsert(create_df(spark, COUNTS_SPEC.schema, [(3, 1)])).read().inputFiles()
    )
    assert len(before) >= 16 and len(before - after) == 1


def test_table_is_repartitioned_when_partitions_are_oversized(spark, tmp_path):
    store = Store(spark, str(tmp_path), partition_bytes=20_000)
    table = store.table(dataclasses.replace(COUNTS_SPEC, split_by=("k % 2",)))
    table.add(spark.range(40_000).selectExpr("id AS k", "id AS n"), Load("feed", 0))
    for _ in range(2):
        table.add(create_df(spark, COUNTS_SPEC.schema, [(3, 1)]), Load("feed", 1))
    assert store.written_tables()[0].partitions >= 4
    assert_rows(table.read(), [(key, key + (key == 3)) for key in range(40_000)])


def test_upsert_does_not_shuffle_rows_of_unaffected_leading_keys(
    spark, store, monkeypatch
):
    table = store.table(dataclasses.replace(SERIES_SPEC, partitions=2))
    table.rebuild(spark.range(20_000).selectExpr("id % 50 AS k", "id AS t"))
    plans, original_writer = [], store.writer
    monkeypatch.setattr(
        store,
        "writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "5000"):
        files = rows_by_file(
            table.upsert(create_df(spark, SERIES_SPEC.schema, [(7, 8)])).read()
        )
    anti_join_match = re.search(
        r"\n *\+- Project.*\n *\+- BroadcastHashJoin LeftAnti.*\n *:- Scan", plans[0]
    )
    assert anti_join_match and "Exchange" not in plans[0].partition("Union")[0]
    (updated_series,) = [
        [t for k, t in file if k == 7]
        for file in files
        if (7, 7) in file or (7, 8) in file
    ]
    assert (
        updated_series == sorted([8, *range(7, 20_000, 50)], reverse=True)
        and sum(map(len, files)) == 20_001
    )


def test_versions_are_listed_only_on_first_access(spark, store, pairs, monkeypatch):
    pairs.read()
    Store(spark, store.folder.root).table(PAIRS_SPEC).truncate().upsert(
        create_df(spark, PAIRS_SPEC.schema, [(5,)])
    )
    monkeypatch.delattr(Folder, "names")
    monkeypatch.delattr(Folder, "last_name")
    assert_rows(
        pairs.upsert(create_df(spark, PAIRS_SPEC.schema, [(6,)])).read().select("k"),
        [(5,), (6,)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_leading_key_spans_multiple_files_in_sort_order(spark, store):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 7, id % 13) AS k", "id AS t"
    )
    files = rows_by_file(store.table(SERIES_SPEC).upsert(skewed_df).read())
    stored_rows = [row for file in files for row in file]
    assert stored_rows == sorted(stored_rows, key=lambda row: (row[0], -row[1]))
    assert max(map(len, files)) < len(stored_rows) / 4


def test_rows_sorted_per_task_are_bounded(spark, store, monkeypatch):
    row_count = 2_000 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).selectExpr("7 AS k", "id AS t")
    monkeypatch.setattr(
        runtime, "SORT_BYTES", runtime.estimate_file_bytes(df) * 1_000 // row_count
    )
    table = store.table(dataclasses.replace(SERIES_SPEC, partitions=2))
    for _ in range(2):
        files = rows_by_file(table.upsert(df).read())
        assert [t for file in files for _, t, *_ in file] == [
            *reversed(range(row_count))
        ]
        assert max(map(len, files)) < 1_500


def test_store_with_base_is_copy_on_write(spark, tmp_path):
    base_dir = write_tables(tmp_path / "base", countries=[("Old",)])
    table = Store.scratch(spark, base_dir).table(COUNTRIES).create()
    table.upsert(create_df(spark, COUNTRIES.schema, [("New",)]))
    assert_rows(table.read(), [("Old",), ("New",)])
    assert [path.name for path in Path(base_dir).iterdir()] == ["countries.parquet"]


def test_table_persists_file_format_and_spec(spark, store):
    orc_store = Store(
        spark, store.folder.root, file_format="orc", options={"compression": "zlib"}
    )
    orc_store.table(PAIRS_SPEC).upsert(
        create_df(spark, PAIRS_SPEC.schema, [(1, "", None)])
    )
    assert all(
        path.endswith(".zlib.orc") for path in store.read(PAIRS_SPEC).inputFiles()
    )
    assert_rows(store.read(PAIRS_SPEC), [(1, "", None)])
    assert store.written_tables() == [PAIRS_SPEC]
    with pytest.raises(ValueError, match="other columns or another key"):
        store.read(COUNTS_SPEC.named(PAIRS_SPEC.name))


def test_sql_reads_current_version_by_qualified_name(spark, store, pairs):
    pairs.upsert(create_df(spark, PAIRS_SPEC.schema, [(2, "new", None)]))
    store.table(COUNTS_SPEC).create()
    write_tables(Path(store.folder.root), countries=[("Peru",)])
    register_namespace(store, [PAIRS_SPEC, COUNTS_SPEC, COUNTRIES], "shop")
    assert_rows(spark.sql("SELECT * FROM shop.pairs"), pairs.read())
    assert_rows(spark.sql("SELECT k, n FROM shop.counts"), [])
    assert_rows(spark.sql("SELECT * FROM shop.countries"), [("Peru",)])


def test_last_saved_ignores_failed_saves(store):
    with store.saving("model") as committed_path:
        pass
    with pytest.raises(RuntimeError), store.saving("model"):
        raise RuntimeError("stopped")
    assert store.last_saved("model") == committed_path


def test_read_fails_until_table_is_created(store):
    with pytest.raises(FileNotFoundError, match="no table pairs"):
        store.read(PAIRS_SPEC)
    assert_rows(store.table(PAIRS_SPEC).create().read(), [])


def test_publishing_existing_version_fails(store):
    store.table(PAIRS_SPEC).create()
    with pytest.raises(FileExistsError):
        publish_version(
            store.folder, PAIRS_SPEC.name, latest_version(store.folder, PAIRS_SPEC.name)
        )


def test_bind_schema_resolves_camel_case_fields_and_rejects_missing_columns(spark):
    stations_df = create_df(
        spark, "country_code string, lat float, id int", [("FR", 1.5, 7)]
    )
    bound_df = bind_schema(stations_df, {"id": "string", "countryCode": "string"})
    assert bound_df.columns == ["id", "countryCode"]
    assert_rows(bound_df, [("7", "FR")])
    with pytest.raises(ValueError, match="no column for callSign"):
        bind_schema(stations_df, {"callSign": "string"})


@pytest.mark.parametrize(
    "fault", [{"key": ()}, {"key": ("z",)}, {"descending": ("a",)}, {"version": "k"}]
)
def test_invalid_table_spec_is_rejected(fault):
    with pytest.raises(ValueError):
        dataclasses.replace(PAIRS_SPEC, **fault)


CELL_STRATEGY = st.sampled_from([None, "", "x"])
BATCH_STRATEGY = st.lists(
    st.tuples(st.integers(0, 5), CELL_STRATEGY, CELL_STRATEGY), max_size=6
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["rows", "column", "all"]), BATCH_STRATEGY),
        max_size=4,
    )
)
def test_write_sequences_match_dict_model(spark, writes):
    table = (
        Store.scratch(spark)
        .table(dataclasses.replace(PAIRS_SPEC, partitions=3))
        .create()
    )
    model = {}
    for mode, batch in writes:
        batch_df = create_df(
            spark, SEQUENCED_SCHEMA, [(*row, seq) for seq, row in enumerate(batch)]
        )
        if mode == "column":
            table.upsert_columns(batch_df.drop("b"), latest_by="seq")
        elif mode == "rows":
            table.upsert(batch_df, latest_by="seq")
        else:
            table.replace(batch_df, latest_by="seq")
            model.clear()
        for key, a, b in batch:
            model[key] = (
                key,
                a,
                model.get(key, (None,) * 3)[2] if mode == "column" else b,
            )
    assert_rows(table.read(), model.values())
