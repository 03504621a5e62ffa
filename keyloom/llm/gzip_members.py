"""Write multi-member gzip files in parallel and read individual members by byte range.

Each task attempt writes to new file names and closes its files before it succeeds, so retried or
lost tasks never interfere with others. Only files referenced by the result are part of the output.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.llm.arrays import split_by_size
from keyloom.runtime import get_fixed_partition_count

ADDRESS_SCHEMA = "file string, offset bigint, length bigint"

_GZIP_WINDOW = 31
_BUFFER_BYTES = 1 << 20

# Members that start in the same file range of this size are read by one task, in offset order.
_READ_RANGE_BYTES = 1 << 20


def write_members(
    df: DataFrame, folder: str, suffix: str, file_bytes: int = 1 << 30, level: int = 3
) -> DataFrame:
    """Write each row's binary ``content`` as a gzip member and replace it with its address.

    Row order is preserved within a partition, and files roll over after ``file_bytes``. Files are
    written every time the result is evaluated, so materialize it. ``folder`` is a path or URI that
    all executors can access through PyArrow: a mounted directory, HDFS, S3, GCS or Azure.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _locate(folder)
        stream = file_name = None
        try:
            for batch in batches:
                addresses = []
                for content in batch["content"]:
                    if stream is None or stream.closed:
                        file_name = f"{uuid.uuid4().hex}{suffix}"
                        fs.create_dir(path)
                        stream = fs.open_output_stream(
                            f"{path}/{file_name}", None, _BUFFER_BYTES
                        )
                    member = zlib.compress(content.as_buffer(), level, _GZIP_WINDOW)
                    addresses.append((file_name, stream.tell(), stream.write(member)))
                    if stream.tell() >= file_bytes:
                        stream.close()
                if addresses:
                    columns = batch.drop_columns("content").columns
                    yield pa.record_batch(
                        [*columns, *map(pa.array, zip(*addresses))], schema.names
                    )
        finally:
            if stream is not None:
                stream.close()

    schema = StructType(
        [*df.drop("content").schema, *StructType.fromDDL(ADDRESS_SCHEMA)]
    )
    return df.mapInArrow(write_partition, schema)


def read_members(addresses: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of the member at each row's address, reading only that byte range."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(batch["length"].to_numpy(), _BUFFER_BYTES):
                ranges = zip(
                    *batch[chunk]
                    .select(["file", "offset", "length"])
                    .to_pydict()
                    .values()
                )
                contents = pa.array(read_members_at(folder, ranges), pa.binary())
                yield batch[chunk].append_column("content", contents)

    schema = StructType([*addresses.schema]).add("content", "binary")
    return _partition_by_address(addresses).mapInArrow(read_partition, schema)


def read_members_at(
    folder: str, addresses: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed member at each address. Intended for use inside a task."""
    fs, path = _locate(folder)
    for file_name, ranges in groupby(addresses, itemgetter(0)):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for _, offset, length in ranges:
                yield zlib.decompress(file.read_at(length, offset), _GZIP_WINDOW)


def _partition_by_address(addresses: DataFrame) -> DataFrame:
    """Co-locate nearby addresses so that each task reads few files, in offset order.

    The partition count is fixed because Spark would otherwise coalesce partitions based on the
    small size of the address rows.
    """
    range_id = F.floor(F.col("offset") / _READ_RANGE_BYTES)
    num_partitions = get_fixed_partition_count(addresses.sparkSession)
    return addresses.repartition(num_partitions, "file", range_id).sortWithinPartitions(
        "file", "offset"
    )


def _locate(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
