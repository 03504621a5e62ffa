"""The music jobs as one refresh that can be stopped and taken up again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans.music.cleaning import clean_in_place
from keyloom.plans.music.decades import (
    count_by_decade_and_country,
    rebuild_albums_by_decade,
    rebuild_busy_decades,
)
from keyloom.plans.music.edits import apply_row_writes
from keyloom.plans.music.styles import (
    rebuild_performers_by_style,
    rebuild_style_distribution,
    rebuild_top_styles,
)
from keyloom.plans.music.tables import ALBUMS, ALBUMS_BY_DECADE, PERFORMERS
from keyloom.runtime import run_concurrently
from keyloom.sources.store import Store

DECADES_BEFORE_REFRESH = ALBUMS_BY_DECADE.named("decades_before_refresh")


def refresh(store: Store, run: str) -> DataFrame:
    """Apply the pending writes, clean the performers and rebuild every derived table.

    ``run`` names this refresh. Finished jobs are noted under that name, so calling again with it
    goes on with the unfinished ones.

    Returns:
        The albums per decade and country before and after the refresh.
    """

    def finish(*jobs: Callable[[Store], object]) -> None:
        for job in jobs:
            note = f"_runs/{run}/{job.__name__}"
            if not store.folder.exists(note):
                job(store)
                store.folder.publish_text(note, "")

    finish(record_decades_before, apply_row_writes, clean_in_place)
    run_concurrently(
        store.spark,
        lambda: finish(rebuild_performers_by_style),
        lambda: finish(rebuild_style_distribution, rebuild_top_styles),
        lambda: finish(rebuild_albums_by_decade),
        lambda: finish(rebuild_busy_decades),
    )
    before = store.read(DECADES_BEFORE_REFRESH).withColumnRenamed(
        "album_count", "count_before"
    )
    after = store.read(ALBUMS_BY_DECADE).withColumnRenamed("album_count", "count_after")
    return before.join(after, list(ALBUMS_BY_DECADE.key), "full").fillna(0)


def record_decades_before(store: Store) -> None:
    """Store the decade report of the untouched tables, so that a resumed run still has it."""
    counts = count_by_decade_and_country(store.read(ALBUMS), store.read(PERFORMERS))
    store.table(DECADES_BEFORE_REFRESH).rebuild(counts)


def music_refresh_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a full refresh moves the album counts per decade and country."""
    return refresh(Store.scratch(spark, data_dir), run="first")
