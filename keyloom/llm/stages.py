"""Run pipeline stages with checkpointing so that an interrupted run can resume.

Each checkpoint is keyed by its stage name and a lineage hash of the input files and all stage names
up to that point. Changing the input or stage order therefore never reuses a stale checkpoint. Stage
code is not part of the hash, so code changes require a new stage name or a new store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.queries import read_table
from keyloom.sources.store import Store

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageResult(NamedTuple):
    """A stage's Parquet output path and row count, and whether a checkpoint was reused."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    store: Store,
    stages: Sequence[Stage],
    data_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply ``stages`` to ``documents`` in order, skipping any that are already checkpointed.

    Args:
        store: Checkpoint storage. An interrupted stage is rerun into a new directory.
        stages: ``(name, function)`` pairs. Each function takes the session, the previous stage's
            output and ``data_dir``.
        data_dir: Directory of input tables. An empty table produces empty results.
        side_tables: Tables other than ``documents`` that any stage reads.
    """
    spark, results = store.spark, []
    docs, *side_dfs = (
        read_table(spark, data_dir, name) for name in ("documents", *side_tables)
    )
    lineage_hash = hashlib.sha256(
        repr([_fingerprint_files(df) for df in (docs, *side_dfs)]).encode()
    )
    for name, stage in stages:
        lineage_hash.update(f"/{name}".encode())
        checkpoint_key = f"{name}/{lineage_hash.hexdigest()[:16]}"
        if not (reused := store.has_saved(checkpoint_key)):
            with store.saving(checkpoint_key) as path:
                store.writer(stage(spark, docs, data_dir)).parquet(path)
        path = store.last_saved(checkpoint_key)
        docs = store.reader().parquet(path)
        results.append(StageResult(name, path, docs.count(), reused))
    return results


def _fingerprint_files(df: DataFrame) -> int | None:
    """Hash each non-empty file's path, size and modification time without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    fields = (
        metadata["file_path"],
        metadata["file_size"],
        metadata["file_modification_time"],
    )
    file_hashes = df.select(F.xxhash64(*fields).alias("file")).distinct()
    return file_hashes.agg(F.bit_xor("file")).first()[0]
