"""Read text files into a table of lines, the input to every bulk load.

Each line has a unique, monotonically increasing ``line_id``, its ``file_name`` and its text.
The ID determines precedence when deduplicating lines by key. Lines read from files also have a
per-file ``line_no``, which does not depend on which other files are read in the same batch.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.joins import with_size_estimate
from keyloom.operators.ranking import number_rows, row_in_partition
from keyloom.runtime import materialize
from keyloom.sources.files import Folder
from keyloom.sources.spec import TableSpec

LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line": "string"}

_LINES_PER_SPLIT = 10**10

# Suffix to strip from file names: a Spark part file name or a compression extension.
_FILE_SUFFIX_PATTERN = r"(/part-\d+[^/]*|\.(gz|bz2|zst|lz4|snappy|deflate))$"

_BYTE_ORDER_MARK = "\ufeff"


def lines_table(name: str) -> TableSpec:
    """Return the spec for a stored table of lines."""
    return TableSpec(name, LINE_COLUMNS, key=("line_id",))


# Full-table exports, distinguished by file name.
BULK_LINES = lines_table("bulk_lines")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob and number its lines with :func:`number_lines`."""
    return number_lines(with_splits(spark.read.text(str(path))), str(path))


def with_splits(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its input ``split``."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return text_df.select(split.alias("split"), F.col("value").alias("line"))


def number_lines(lines: DataFrame, path: str) -> DataFrame:
    """Add file names, IDs and line numbers to the :func:`with_splits` output read from ``path``.

    File names are relative to the base directory of ``path`` or its glob, without a compression
    extension. Spark part files take the name of their parent directory. IDs are ordered by file
    path and then by line position.

    Spark reads a file's splits in arbitrary order, so lines are numbered within each split in a
    single scan, and only the list of splits is sorted.
    """
    scanned_df = materialize(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_sizes = scanned_df.groupBy("split").agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("split.file_path").orderBy("split")
    )
    splits = number_rows(
        split_sizes.withColumn("before", running_total - F.col("size")),
        [F.asc("split")],
        "number",
    )
    named_splits = splits.withColumn(
        "file_name", _relative_file_name(lines.sparkSession, path)
    )
    position_in_split = F.col("position") - F.col("start") + 1
    return scanned_df.join(with_size_estimate(named_splits), "split").select(
        ((F.col("number") - 1) * _LINES_PER_SPLIT + position_in_split).alias("line_id"),
        "file_name",
        "line",
        (F.col("before") + position_in_split).alias("line_no"),
    )


def escape_leading_bom(line: Column, is_first_line: Column | None = None) -> Column:
    """Double a leading byte order mark on a file's first line, since readers strip the first one.

    By default, the first row of each partition is treated as the first line of a file.
    """
    is_first = row_in_partition() == 0 if is_first_line is None else is_first_line
    needs_escape = is_first & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def filter_lines_by_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Keep the lines whose file name exactly matches ``file_name``."""
    return lines.filter(F.col("file_name") == file_name)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .drop("file_name")
    )
    return lines.join(with_size_estimate(headers), "line_id", "left_anti")


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    depth = Folder(spark, base_path, {}).depth()
    # A plus sign is literal in a URI path, so escape it to stop it being decoded as a space.
    decoded_path = F.url_decode(
        F.replace(F.col("split.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.regexp_replace(
        decoded_path, f"^[^/]*(//[^/]*)?/([^/]+/){{0,{depth}}}", ""
    )
    return F.regexp_replace(relative_path, _FILE_SUFFIX_PATTERN, "")
