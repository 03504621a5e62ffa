"""Command registry that maps each CLI command to a job and its argument definitions."""

from __future__ import annotations

import pkgutil

from keyloom.cli.inputs import (
    CsvFilesArgument,
    StreamSourceArgument,
    KeyValueArgument,
    SearchArgument,
    StoreArgument,
    FlagArgument,
    ValueArgument,
)
from keyloom.plans import admin
from keyloom.plans.labour import editions
from keyloom.plans.messages import (
    counters,
    hashtags,
    keywords,
    mood_model,
    sessions,
    topics,
    windows,
)
from keyloom.plans.music import (
    catalog,
    cleaning,
    decades,
    edits,
    live_styles,
    migration,
    refresh,
    styles,
    suggestions,
    type_model,
)
from keyloom.plans.music import layouts as music_layouts
from keyloom.plans.music.tables import PERFORMER_WRITES
from keyloom.plans.search import finding, indexing
from keyloom.plans.stores import moving, reports
from keyloom.plans.weather import (
    archive,
    climate,
    forecasts,
    ingest,
    labels,
    live,
    means,
)
from keyloom.plans.weather import layouts as weather_layouts
from keyloom.plans.weather.tables import WEATHER_LINES

STORE = StoreArgument("store")
SOURCE = StoreArgument("source")
TARGET = StoreArgument("target")
CSV = CsvFilesArgument("lines")
SEARCH = SearchArgument("search")
TOP = ValueArgument("top", "how many to list before the rest is summed", int)
BUCKETS = ValueArgument("buckets", "the number of buckets", int)
TRIGGER_INTERVAL = ValueArgument(
    "every", "keep running at this interval, as in '5 seconds'; else catch up and stop"
)
SQL = ValueArgument("text", "the SQL text")
FUNCTIONS = KeyValueArgument(
    "functions", "named functions for the SQL text, as in 'twice(n int)=2 * n'"
)
FILE_STREAM = (
    STORE,
    ValueArgument("folder", "a folder of text files, also compressed"),
    TRIGGER_INTERVAL,
)
MESSAGE_STREAM = (
    STORE,
    StreamSourceArgument("messages", keywords.MESSAGES),
    TRIGGER_INTERVAL,
)
LINE_STREAM = (STORE, StreamSourceArgument("lines", WEATHER_LINES), TRIGGER_INTERVAL)
WRITE_STREAM = (
    STORE,
    StreamSourceArgument("writes", PERFORMER_WRITES),
    TRIGGER_INTERVAL,
)

COMMANDS = {
    "query": (
        admin.run_query,
        STORE,
        ValueArgument("name", "the query, as listed in the README"),
        KeyValueArgument(
            "settings", "the query's parameters, with values in JSON, as in top=5"
        ),
    ),
    "sql": (
        reports.query_by_sql,
        STORE,
        SQL,
        FUNCTIONS,
        ValueArgument("namespace", "also offer the tables as <namespace>.<table>"),
    ),
    "store-report": (
        reports.store_report,
        STORE,
        SQL,
        FUNCTIONS,
        ValueArgument("table", "the name of the result table"),
        ValueArgument("key", "its key columns", many=True),
    ),
    "migrate": (
        moving.migrate_tables,
        SOURCE,
        TARGET,
        ValueArgument("tables", "the tables to copy; by default all", many=True),
        KeyValueArgument(
            "transforms",
            "DataFrame functions, as in albums=module:name",
            kind=pkgutil.resolve_name,
        ),
        KeyValueArgument(
            "keys",
            "new keys, as in albums=performer,title",
            kind=lambda key: key.split(","),
        ),
    ),
    "repartition": (
        admin.repartition_table,
        STORE,
        ValueArgument("table", "the table's name"),
        ValueArgument("partitions", "its new number of partitions", int),
    ),
    "unused-paths": (admin.list_unused_paths, STORE),
    # Music
    "load-catalog": (
        catalog.load_catalog,
        STORE,
        CSV,
        FlagArgument(
            "allow_empty", "go on, and empty its table, if a file is missing or empty"
        ),
    ),
    "export-catalog": (catalog.export_catalog, SOURCE, TARGET),
    "load-performers": (catalog.load_performers, STORE, CSV),
    "load-albums": (catalog.load_albums, STORE, CSV),
    "apply-row-writes": (edits.apply_row_writes, STORE),
    "apply-column-writes": (edits.apply_column_writes, STORE),
    "clean-performers": (cleaning.clean_in_place, STORE),
    "performers-by-style": (styles.rebuild_performers_by_style, STORE),
    "style-distribution": (styles.rebuild_style_distribution, STORE),
    "top-styles": (styles.rebuild_top_styles, STORE, TOP),
    "albums-by-decade": (decades.rebuild_albums_by_decade, STORE),
    "busy-decades": (
        decades.rebuild_busy_decades,
        STORE,
        ValueArgument("above", "albums to exceed", int),
    ),
    "decade-sketches": (decades.rebuild_decade_sketches, STORE),
    "refresh-music": (
        refresh.refresh,
        STORE,
        ValueArgument("run", "a name; give it again to resume"),
    ),
    "rekey-albums": (music_layouts.rekey_albums, STORE),
    "look-up-releases": (
        music_layouts.look_up_releases,
        STORE,
        ValueArgument("countries", "the countries of release", many=True),
        ValueArgument("first_year", "the first year to include", int),
        ValueArgument("last_year", "the last year to include", int),
    ),
    "export-albums": (
        music_layouts.export_sorted_albums,
        STORE,
        ValueArgument("folder", "a new folder"),
    ),
    "bucket-performers": (music_layouts.bucket_performers, STORE, BUCKETS),
    "attach-performers": (music_layouts.attach_performers, STORE, BUCKETS),
    "migrate-performers": (
        migration.migrate,
        SOURCE,
        TARGET,
        ValueArgument(
            "transform",
            "a DataFrame function, as in package.module:name",
            pkgutil.resolve_name,
        ),
    ),
    "reconcile-performers": (migration.reconcile, SOURCE, TARGET),
    "follow-styles": (live_styles.follow_style_distribution, *WRITE_STREAM),
    "suggest-styles": (suggestions.model_style_suggestions, STORE),
    "model-performer-types": (type_model.model_performer_types, STORE),
    "predict-performer-types": (type_model.predict_types, STORE),
    # Search
    "index-albums": (indexing.index_albums, STORE),
    "index-performers": (indexing.index_performers, STORE),
    "index-writes": (indexing.index_pending_writes, STORE),
    "find-albums": (finding.find_albums, STORE, SEARCH),
    "find-performers": (finding.find_performers, STORE, SEARCH),
    # Labour
    "load-unemployment": (
        editions.load_unemployment,
        STORE,
        CSV,
        ValueArgument(
            "columns", "the files' columns, if not in the table's order", many=True
        ),
    ),
    # Weather
    "load-stations": (ingest.load_stations, STORE, CSV),
    "validate-readings": (ingest.validate_readings, STORE, CSV),
    "preview-readings": (ingest.preview_ingest, STORE, CSV),
    "ingest-readings": (ingest.ingest_readings, STORE, CSV),
    "refresh-monthly-means": (
        means.refresh_monthly_means,
        STORE,
        CSV,
        ValueArgument(
            "season", "a country and its months, as in FR:3-6", means.Season.parse
        ),
    ),
    "relabel-sky": (
        labels.relabel_sky,
        STORE,
        KeyValueArgument("labels", "new labels by code", int),
    ),
    "rekey-readings": (weather_layouts.rekey_readings, STORE),
    "daily-summary": (weather_layouts.rebuild_daily_summary, STORE),
    "follow-readings": (live.follow_readings, *LINE_STREAM),
    "follow-csv": (live.follow_csv_files, *FILE_STREAM),
    "account-for-csv": (live.account_for_files, STORE),
    "archive-readings": (
        archive.archive_readings,
        SOURCE,
        TARGET,
        ValueArgument("year", "the first year that stays", int),
        ValueArgument("month", "the first month of that year that stays", int),
    ),
    "follow-station-means": (live.follow_station_means, *LINE_STREAM),
    "cluster-climates": (
        climate.cluster_climates,
        STORE,
        ValueArgument("climates", "how many", int),
    ),
    "model-temperature": (forecasts.model_temperature, STORE),
    "model-rain": (forecasts.model_rain, STORE),
    # Messages
    "count-keywords": (counters.follow_keyword_counts, *MESSAGE_STREAM),
    "capture-messages": (counters.capture_messages, *FILE_STREAM),
    "count-first-deliveries": (counters.follow_first_deliveries, *MESSAGE_STREAM),
    "count-by-posting-time": (windows.follow_posting_counts, *MESSAGE_STREAM),
    "backfill-keywords": (
        counters.backfill_keyword_counts,
        STORE,
        ValueArgument("since", "the first time of arrival to include, in UTC"),
        ValueArgument("until", "the first time of arrival to leave out, in UTC"),
    ),
    "follow-keywords": (keywords.follow_keyword_occurrences, *MESSAGE_STREAM),
    "follow-mood": (windows.follow_mood, *MESSAGE_STREAM),
    "follow-reach": (windows.follow_keyword_reach, *MESSAGE_STREAM),
    "follow-hashtags": (hashtags.follow_top_hashtags, *MESSAGE_STREAM, TOP),
    "follow-sessions": (sessions.follow_sessions, *MESSAGE_STREAM),
    "model-moods": (mood_model.model_moods, STORE),
    "discover-topics": (
        topics.discover_topics,
        STORE,
        ValueArgument("topics", "how many", int),
    ),
}
