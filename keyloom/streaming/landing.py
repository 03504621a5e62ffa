"""Streaming input from landing folders, either live or replayed from an archive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.runtime import repartition_small_input, scratch_path
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

NUM_DELIVERIES = 3

StreamJob = Callable[[Store, DataFrame], Sequence[StreamingQuery]]


def read_landing(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of ``spec``."""
    return spark.readStream.schema(spec.schema).parquet(str(path))


def read_text_landing(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from plain or compressed text files in a landing folder and its subfolders."""
    return spark.readStream.text(str(path), recursiveFileLookup=True)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the non-null ``order_col``."""
    if num_ranges < 2:
        return [df]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = df.agg(
        F.percentile_approx(order_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    dtype = df.schema[order_col].dataType
    above_bounds = [
        F.col(order_col) > F.lit(bound).cast(dtype)
        for bound in dict.fromkeys(bounds or [])
    ]
    range_conditions = pairwise([F.lit(True), *above_bounds, F.lit(False)])
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in range_conditions
    ]


def process_deliveries(
    job: StreamJob, store: Store, spec: TableSpec, deliveries: Iterable[DataFrame]
) -> None:
    """Append each delivery to a scratch landing folder, running ``job`` to completion after each.

    The job stops between deliveries and resumes from its checkpoint.
    """
    landing_path = scratch_path(store.spark, "landing")
    for delivery_df in deliveries:
        repartition_small_input(delivery_df).write.mode("append").parquet(landing_path)
        await_all(job(store, read_landing(store.spark, landing_path, spec)))


def replay(
    job: StreamJob, spark: SparkSession, data_dir: str, spec: TableSpec, order_col: str
) -> Store:
    """Replay the archived table ``spec`` through a streaming job in ascending ``order_col`` ranges.

    Returns:
        The writable clone of ``data_dir`` that contains the job's output.
    """
    store = Store.scratch(spark, data_dir)
    process_deliveries(job, store, spec, split_into_ranges(store.read(spec), order_col))
    return store
