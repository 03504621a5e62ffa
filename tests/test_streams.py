"""Test exactly-once stream processing across restarts, failures and out-of-order arrival.

All messages and CSV lines are synthetic test data.
"""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from keyloom import Store
from keyloom.plans.messages import counters, hashtags, sessions, windows
from keyloom.plans.messages.keywords import MESSAGES
from keyloom.plans.music import edits, live_styles
from keyloom.plans.music.tables import PERFORMER_WRITES, PERFORMERS
from keyloom.plans.registry import get_reference_sql
from keyloom.plans.weather import ingest, live
from keyloom.plans.weather.tables import WEATHER_LINES
from keyloom.sources import table
from keyloom.sources.loading import rejected_lines_spec
from keyloom.streaming import landing
from keyloom.streaming.landing import (
    process_deliveries,
    read_landing,
    replay,
    split_into_ranges,
)
from tests.support import assert_rows, run_duckdb, create_df, rows_by_file, to_tuples

MIDNIGHT = datetime(2024, 1, 1)


def messages(spark, *rows):
    """Build messages from (id, seconds from midnight, text), with equal event and arrival times."""
    timestamped = [
        (key, MIDNIGHT + timedelta(seconds=second), text) for key, second, text in rows
    ]
    return create_df(
        spark,
        MESSAGES.schema,
        [(key, 1, ts, ts, text) for key, ts, text in timestamped],
    )


def test_keyword_counts_accumulate_and_sort_by_keyword_then_time_desc_across_midnight(
    spark, store
):
    first_df = messages(
        spark, (1, 1, "LOVE love! :) :-)"), (3, 5, "love"), (5, -9, "love :)")
    )
    second_df = messages(spark, (2, 4, "hate  hate :( love"), (4, 6, "lovely joy"))
    process_deliveries(
        counters.follow_keyword_counts, store, MESSAGES, [first_df, second_df]
    )
    assert sum(rows_by_file(store.read(counters.KEYWORD_COUNTS)), []) == [
        ("hate", "2024-01-01 00:00:05", 2),
        ("joy", "2024-01-01 00:00:05", 2),
        ("joy", "2023-12-31 23:59:55", 1),
        ("love", "2024-01-01 00:00:10", 1),
        ("love", "2024-01-01 00:00:05", 2),
        ("love", "2023-12-31 23:59:55", 1),
        ("sadness", "2024-01-01 00:00:05", 1),
    ]


def test_stream_with_processing_time_trigger_resets_counters_and_keeps_running(
    spark, store, tmp_path
):
    spec = counters.KEYWORD_COUNTS
    landing_dir = str(tmp_path / "landing")
    store.table(spec).add(create_df(spark, spec.schema, [("love", "long ago", 7)]))
    messages(spark, (1, 1, "love")).write.parquet(landing_dir)
    stream_df = read_landing(spark, landing_dir, MESSAGES)
    (query,) = counters.follow_keyword_counts(
        store, stream_df, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        messages(spark, (2, 2, "love")).write.mode("append").parquet(landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(store.read(spec), [("love", "2024-01-01 00:00:05", 2)])


def test_deduplication_keeps_first_arrival_when_redelivered_a_year_later(spark, store):
    first_df = messages(spark, (1, 8, "hate"), (1, 1, "love love"), (2, 2, "nothing"))
    redelivered_df = messages(
        spark, (1, 400 * 86_400, "love love"), (2, 400 * 86_400, ":)")
    )
    process_deliveries(
        counters.follow_first_deliveries, store, MESSAGES, [first_df, redelivered_df]
    )
    assert_rows(
        store.read(counters.DEDUPLICATED_COUNTS), [("love", "2024-01-01 00:00:05", 2)]
    )


def run_and_get_state_operators(job, store, batches):
    """Run the job and return the state operator metrics from each query's last run."""
    runs = []
    process_deliveries(
        lambda *args: runs.append(job(*args)) or runs[-1], store, MESSAGES, batches
    )
    return [state for query in runs[-1] for state in query.lastProgress.stateOperators]


def test_windowed_counts_are_stateless(spark, store):
    batches = [messages(spark, (hour, hour * 3600, "love")) for hour in (3, 0)]
    assert (
        run_and_get_state_operators(windows.follow_posting_counts, store, batches) == []
    )
    assert store.read(windows.ON_TIME_COUNTS).count() == 2


def test_hot_key_is_deduplicated_before_rocksdb_state_store(spark, store):
    duplicates_df = messages(spark, *((7, second, "love") for second in range(500)))
    (state,) = run_and_get_state_operators(
        counters.follow_first_deliveries, store, [duplicates_df]
    )
    assert state.numRowsUpdated == 1 and state.customMetrics["rocksdbGetCount"] < 5


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (counters.follow_keyword_counts, counters.KEYWORD_COUNTS),
        (hashtags.follow_top_hashtags, hashtags.HASHTAG_COUNTS),
        (sessions.follow_sessions, sessions.SESSIONS),
    ],
)
def test_batch_does_not_read_or_rewrite_earlier_date_partitions(
    spark, store, job, spec
):
    def generate_batches():
        yield messages(spark, (1, 0, "love #a"))
        # Corrupt the first day's file so that any attempt to read it fails.
        (path,) = store.read(spec).inputFiles()
        Path(unquote(urlparse(path).path)).write_text("spoilt")
        yield messages(spark, (2, 90_000, "love #a"))

    process_deliveries(job, store, MESSAGES, generate_batches())
    assert len(store.read(spec).inputFiles()) == 2


def test_late_messages_are_quarantined_once(spark, awkward_dir):
    store = replay(
        windows.follow_posting_counts, spark, awkward_dir, MESSAGES, "received_at"
    )
    late_sql = "FROM messages WHERE (received_at BETWEEN ts AND ts + INTERVAL 60 SECOND) IS NOT TRUE"
    quarantined_df = spark.read.parquet(store.folder.path(windows.LATE_MESSAGES_FOLDER))
    assert_rows(quarantined_df, run_duckdb(awkward_dir, late_sql))


def test_invalid_lines_are_quarantined_once_when_file_is_redelivered(
    spark, awkward_dir
):
    store = Store.scratch(spark, awkward_dir)
    process_deliveries(
        live.follow_readings, store, WEATHER_LINES, [store.read(WEATHER_LINES)] * 2
    )
    rejected_df = store.read(rejected_lines_spec(live.LIVE_READINGS))
    assert_rows(
        rejected_df,
        run_duckdb(awkward_dir, get_reference_sql(ingest.weather_csv_rejects)),
    )


def test_streaming_performer_writes_match_batch_upsert(spark, awkward_dir):
    job = live_styles.follow_style_distribution
    store = replay(job, spark, awkward_dir, PERFORMER_WRITES, "write_id")
    assert_rows(
        store.read(PERFORMERS),
        run_duckdb(awkward_dir, get_reference_sql(edits.upsert_rows)),
    )


def test_keyword_reach_includes_late_arriving_files(spark, store):
    batches = [
        messages(spark, (key, second, "love")) for key, second in enumerate([0, 9e4, 1])
    ]
    process_deliveries(windows.follow_keyword_reach, store, MESSAGES, batches)
    assert_rows(
        store.read(windows.REACH).select("occurrences", "users"), [(2, 1), (1, 1)]
    )


def test_split_into_ranges_covers_all_rows_in_order(spark, awkward_dir):
    source_df = Store(spark, awkward_dir).read(WEATHER_LINES)
    batches = [
        sorted(to_tuples(batch_df))
        for batch_df in split_into_ranges(source_df, "line_id")
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == sorted(to_tuples(source_df))
