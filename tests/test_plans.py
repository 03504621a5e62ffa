"""Check that physical plans use the optimizations needed at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from keyloom import Store
from keyloom.operators.merge import latest_per_key
from keyloom.operators.search import Search
from keyloom.plans.music.decades import count_by_decade_and_country
from keyloom.plans.music.layouts import join_colocated
from keyloom.plans.music.tables import ALBUMS, PERFORMER_WRITES, PERFORMERS
from keyloom.plans.search.indexing import ALBUM_SEARCH, rebuild_index
from keyloom.plans.weather.ingest import READINGS_CSV
from keyloom.plans.weather.labels import with_sky_label
from keyloom.plans.weather.means import weather_monthly_means
from keyloom.plans.weather.tables import READINGS, SKY_LABELS, WEATHER_LINES
from keyloom.runtime import materialize, setting, shared_folder
from tests.support import get_physical_plan


@pytest.fixture
def sample(spark, sample_dir):
    return Store.scratch(spark, sample_dir)


def test_decade_report_prunes_columns_and_aggregates_before_join(sample):
    plan = get_physical_plan(
        count_by_decade_and_country(sample.read(ALBUMS), sample.read(PERFORMERS))
    )
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert schemas == [
        "struct<performer:string,year:int>",
        "struct<name:string,country:string>",
    ]
    assert (
        "GreaterThanOrEqual(year,1900)" in plan
        and "Not(EqualTo(country,Unknown))" in plan
    )
    assert plan.index("partial_count") < plan.index("Join type")


def test_monthly_means_push_down_both_filters(spark, sample_dir):
    plan = get_physical_plan(weather_monthly_means(spark, sample_dir))
    assert "LessThanOrEqual(month,6)" in plan and "EqualTo(country_code,FR)" in plan
    assert "wind_speed" not in plan


def test_search_pushes_terms_to_index_scan_and_exact_filters_to_table_scan(sample):
    search = Search(words={"title": "Night River"}, exact={"status": "Official"})
    index_df = rebuild_index(sample, ALBUM_SEARCH)
    plan = get_physical_plan(
        ALBUM_SEARCH.find(sample.read(ALBUMS), index_df, {"one": search})
    )
    assert "EqualTo(term,Night)" in plan and "EqualTo(term,River)" in plan
    assert "EqualTo(status,Official)" in plan and "EqualTo(term,Official)" not in plan


def test_lookup_is_broadcast_only_below_threshold(spark, sample):
    def get_join_plan():
        return get_physical_plan(
            with_sky_label(sample.read(READINGS), sample.read(SKY_LABELS), "label")
        )

    assert "hashpartitioning" not in get_join_plan()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10"):
        assert re.search(r"hashpartitioning\(sky_condition#", get_join_plan())


def test_colocated_join_uses_buckets_and_shuffles_only_albums(spark, sample_dir):
    plan = get_physical_plan(join_colocated(spark, sample_dir))
    assert "Bucketed: true" in plan
    assert plan.count("albums.parquet") == plan.count("hashpartitioning") == 1


def test_writes_are_partially_deduplicated_before_shuffle(sample):
    plan = get_physical_plan(
        latest_per_key(sample.read(PERFORMER_WRITES), ["name"], ["write_id"])
    )
    assert plan.index("1, Partial") < plan.index("hashpartitioning")


def test_csv_parsing_validates_once_without_python_udfs_or_shuffle(sample):
    plan = get_physical_plan(READINGS_CSV.rows(sample.read(WEATHER_LINES)))
    assert plan.count("RLIKE") == 1 and "Python" not in plan and "Exchange" not in plan


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
