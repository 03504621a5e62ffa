"""A two-level index that maps URLs to web archive records.

Index lines use the CDXJ format ``<key> <timestamp> <JSON>``, where the key is the URL with its host
reversed. Lines are sorted and stored in compressed blocks. A sparse index has one entry per block
and is split into pages, which are loaded one at a time. A lookup runs a binary search over the page
key ranges, then within a page, then within a block, and reads no other data.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.gzip_members import ADDRESS_SCHEMA, read_members_at, write_members
from keyloom.runtime import materialize

BLOCK_LINES = 1_000

# Page key ranges are sent to every task. With full blocks, this limit covers 10^11 captures.
MAX_PAGES = 100_000

# Longer keys are truncated to bound the sparse index size. Lookups then compare the full URLs.
KEY_CHARACTERS = 200

_ADDRESS_COLUMNS = ("file", "offset", "length")
_ROWS_PER_BATCH = 10_000

# Captures the host, non-default port, path and query. Skips any scheme, user, www or default port.
_URL_PATTERN = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)([^?#]*)\??([^#]*)"
)


def escape_url(url: Column) -> Column:
    """Percent-encode whitespace in a URL that would break a header or an index line."""
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def url_key(url: Column) -> Column:
    """A URL's sort key, such as ``com,example,blog)/a?x=1&y=2``. Null is like an empty URL.

    The key is in lower case, has its parameters in order and lacks the scheme and the fragment.
    """
    normalized = F.lower(escape_url(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    full_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )
    return F.left(full_key, F.lit(KEY_CHARACTERS))


def write_index(
    entries_df: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write a new index from rows of ``key`` and ``line`` (the index line without its key).

    Sorting on the full line spreads a skewed key's captures across tasks and blocks. The pages
    table is written last, so an index without it is incomplete and cannot be read.
    """
    blocks_df = _write_index_level(
        entries_df.select("key", "key", "line"), index_dir, ".cdxj.gz", block_lines
    )
    block_metadata = F.to_json(F.struct("last_key", *_ADDRESS_COLUMNS))
    sparse_index_df = blocks_df.select("first_key", "last_key", block_metadata)
    _write_index_level(
        sparse_index_df, index_dir, ".idx.gz", block_lines
    ).write.parquet(f"{index_dir}/pages")


def search_index(ranges_df: DataFrame, index_dir: str) -> DataFrame:
    """Return the ``key`` and ``line`` of every entry in each distinct ``[low, high]`` key range."""
    pages_df = ranges_df.sparkSession.read.parquet(f"{index_dir}/pages")
    pages = (
        pages_df.orderBy("first_key", "last_key")
        .limit(MAX_PAGES + 1)
        .toArrow()
        .to_pylist()
    )
    if len(pages) > MAX_PAGES:
        raise ValueError(
            f"the index has over {MAX_PAGES} pages; write it with larger blocks"
        )

    def find_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _find_overlapping_members(pages, _rows(batches)),
            ["low", "high", *_ADDRESS_COLUMNS],
        )

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lines, key_ranges in _read_index_blocks(index_dir, batches):
            blocks = [
                {"first_key": key, **json.loads(line)} for key, line in zip(keys, lines)
            ]
            yield from _to_record_batches(
                _find_overlapping_members(blocks, key_ranges),
                ["low", "high", *_ADDRESS_COLUMNS],
            )

    def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lines, key_ranges in _read_index_blocks(index_dir, batches):
            spans = (
                range(bisect_left(keys, low), bisect_right(keys, high))
                for low, high in key_ranges
            )
            yield from _to_record_batches(
                ((keys[i], lines[i]) for span in spans for i in span), ["key", "line"]
            )

    def partition_by_member(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "file", "offset").sortWithinPartitions(
            "file", "offset"
        )

    lookup_schema = f"low string, high string, {ADDRESS_SCHEMA}"
    page_lookups_df = (
        ranges_df.select("low", "high")
        .dropna()
        .distinct()
        .mapInArrow(find_pages, lookup_schema)
    )
    block_lookups_df = partition_by_member(page_lookups_df).mapInArrow(
        find_blocks, lookup_schema
    )
    return partition_by_member(block_lookups_df).mapInArrow(
        find_lines, "key string, line string"
    )


def _write_index_level(
    entries_df: DataFrame, index_dir: str, suffix: str, block_lines: int
) -> DataFrame:
    """Sort entries and write them as gzip members. Return each member's key range and address."""

    def build_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        while block := list(islice(rows, block_lines)):
            content = "".join(f"{key} {line}\n" for key, _, line in block).encode()
            yield pa.record_batch(
                [[block[0][0]], [block[-1][1]], [content]], column_names
            )

    column_names = ["first_key", "last_key", "content"]
    sorted_df = entries_df.toDF("first_key", "last_key", "line").orderBy(
        "first_key", "last_key", "line"
    )
    members_df = sorted_df.mapInArrow(
        build_members, "first_key string, last_key string, content binary"
    )
    return materialize(write_members(members_df, index_dir, suffix))


def _find_overlapping_members(
    members: list[dict], key_ranges: Iterator[tuple[str, str]]
) -> Iterator[tuple]:
    """Yield each requested key range with the address of every member that overlaps it."""
    members = sorted(
        members, key=lambda member: (member["first_key"], member["last_key"])
    )
    first_keys, last_keys = (
        [member[field] for member in members] for field in ("first_key", "last_key")
    )
    for low, high in key_ranges:
        for member in members[
            bisect_left(last_keys, low) : bisect_right(first_keys, high)
        ]:
            yield low, high, member["file"], member["offset"], member["length"]


def _read_index_blocks(
    index_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Group consecutive ranges by address and yield each member's keys, lines and those ranges."""
    for address, lookups in groupby(_rows(batches), lambda row: row[2:]):
        (content,) = read_members_at(index_dir, [address])
        keys, lines = zip(
            *(line.split(" ", 1) for line in content.decode().split("\n")[:-1])
        )
        yield keys, lines, (row[:2] for row in lookups)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)], column_names
        )
