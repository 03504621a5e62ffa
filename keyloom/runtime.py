"""Spark session utilities for shared scratch storage, size estimation and parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Repartition inputs above MIN_REPARTITION_BYTES in total but below SPLIT_BYTES per core.
MIN_REPARTITION_BYTES = 1 << 20
SPLIT_BYTES = 4 << 20

# Target on-disk bytes per sort task. The data can be 50 times larger once decompressed.
SORT_BYTES = 4 << 20

# Spark reports the maximum possible size for a source whose size is unknown.
_UNKNOWN_BYTES = 1 << 56

Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode, the setting is optional
    and defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/keyloom-{app_id}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and ordering."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Unlike a checkpoint, the result has a known size and supports column pruning and predicate
    pushdown, so iterative jobs are planned from actual sizes instead of compounding estimates.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count those that meet ``condition`` (or all)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get.get("rows", 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_file_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of ``rows``, or return 0 if that requires running the query.

    The optimizer cannot estimate aggregates, and sizes a join as the product of its inputs.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    if "Aggregate [" in plan.toString():
        return 0
    leaves = plan.collectLeaves()
    leaf_sizes = (
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(
        estimate_plan_bytes(rows),
        sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES),
    )


def get_sort_task_count(size: int) -> int:
    """Return the number of tasks needed to sort ``size`` on-disk bytes in bounded memory."""
    return size // SORT_BYTES + 1


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for buckets or streaming state, which Spark cannot coalesce later.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores) if is_local_mode(spark) else shuffle_partitions
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split, before expensive per-row work.

    Tiny inputs, large inputs and streaming DataFrames are returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not MIN_REPARTITION_BYTES < estimate_plan_bytes(rows) < cores * SPLIT_BYTES
    ):
        return rows
    return rows.repartition(cores)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
