"""Read and write WARC 1.1 web archives with payload deduplication and a URL index.

Each record is a separate gzip member, so standard tools can read the files and a lookup reads only
the byte ranges listed in the capture index. Pages are written without a shuffle, except for those
that may have a duplicate payload.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.capture_index import (
    BLOCK_LINES,
    escape_url,
    search_index,
    url_key,
    write_index,
)
from keyloom.llm.frames import sparse_join
from keyloom.llm.gzip_members import ADDRESS_SCHEMA, read_members, write_members
from keyloom.operators.joins import skew_join
from keyloom.runtime import repartition_small_input, materialize, materialize_and_count
from keyloom.sources.files import Folder

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CAPTURE_SCHEMA = f"url string, record_type string, record_id string, {ADDRESS_SCHEMA}"
_MAX_UNICODE_CHAR = "\U0010ffff"


@dataclass(frozen=True)
class WarcArchive:
    """WARC files and their capture index, stored in a folder shared by all executors."""

    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1_000,
        block_lines: int = BLOCK_LINES,
    ) -> WarcArchive:
        """Write one record per row of ``pages`` to a new archive. Raise if it already exists.

        Args:
            pages: An integer ``page_id``, ``url`` and ``html``; no other column is read. Null html
                becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in a
                URL is percent-encoded. Duplicate rows produce duplicate records.
            captured_at: Capture timestamp of the records. Defaults to the current time.
            min_revisit_bytes: Minimum payload size for deduplication. Among identical payloads,
                only the rows with the highest id are stored as responses, and the rest become
                revisit records. Null ids sort lowest.
            block_lines: Number of captures per index block.
        """
        if Folder(pages.sparkSession, self.folder, {}).exists("index/pages"):
            raise FileExistsError(f"there is an archive at {self.folder} already")
        timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        hashed_pages = (
            repartition_small_input(pages.select("page_id", "url", "html"))
            .select(
                F.col("page_id").cast("long"),
                _target_uri(F.col("url")).alias("url"),
                F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
            )
            .withColumn("digest", F.sha1("payload"))
        )
        large_pages = hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        duplicates = (
            materialize(large_pages.drop("payload"))
            .groupBy("digest")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") > 1)
        )
        with_originals = sparse_join(
            hashed_pages, materialize(duplicates.drop("n")), "digest", "left"
        )
        captures = write_members(
            _build_records(with_originals, timestamp), f"{self.folder}/warc", ".warc.gz"
        )
        index_line = F.concat(
            F.lit(f"{timestamp:%Y%m%d%H%M%S} "), F.to_json(F.struct("*"))
        )
        entries = materialize(
            captures.select(
                url_key(F.col("url")).alias("key"), index_line.alias("line")
            )
        )
        write_index(entries, f"{self.folder}/index", block_lines)
        return self

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Look up index entries by exact match on the ``url`` column, returning each entry once."""
        targets = urls.select(_target_uri(F.col("url")).alias("url")).distinct()
        ranges = targets.select(url_key(F.col("url")).alias("low")).withColumn(
            "high", F.col("low")
        )
        return skew_join(self._search(ranges), targets, ["url"], "left_semi")

    def captures_under(self, prefixes: DataFrame) -> DataFrame:
        """The index entries for each key ``prefix``; ``com,example,`` gives all its subdomains."""
        low = F.col("prefix").alias("low")
        return self._search(
            prefixes.select(low, F.concat(low, F.lit(_MAX_UNICODE_CHAR)).alias("high"))
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given index entries, resolving revisits to original payloads.

        Returns:
            ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the page id of the
            original response) and ``payload``.
        """
        columns = ["page_id", "url", "record_type", "refers_to", "payload"]
        is_revisit = F.col("record_type") == REVISIT
        responses = self._records_at(captures.filter(~is_revisit))
        responses = responses.withColumn("refers_to", F.lit(None).cast("long")).select(
            columns
        )
        revisits, n_revisits = materialize_and_count(
            self._records_at(captures.filter(is_revisit))
        )
        if not n_revisits:
            return responses
        references = (
            revisits.select("original_url", "original_id")
            .toDF("url", "record_id")
            .distinct()
        )
        candidates = self.captures_of(references).dropDuplicates(["record_id"])
        originals = self._records_at(
            candidates.join(references, "record_id", "left_semi")
        ).select(
            F.col("record_id").alias("original_id"),
            F.col("page_id").alias("refers_to"),
            "payload",
        )
        resolved = skew_join(
            revisits.drop("payload"), materialize(originals), ["original_id"], "left"
        )
        return responses.union(resolved.select(columns))

    def _search(self, ranges: DataFrame) -> DataFrame:
        lines = search_index(ranges, f"{self.folder}/index")
        fields = F.from_json(F.split("line", " ", 2)[1], _CAPTURE_SCHEMA)
        return materialize(lines.select(F.inline(F.array(fields))))

    def _records_at(self, captures: DataFrame) -> DataFrame:
        addresses = captures.select("file", "offset", "length")
        return _parse_records(read_members(addresses, f"{self.folder}/warc"))


def _target_uri(url: Column) -> Column:
    return escape_url(F.coalesce(url, F.lit(UNKNOWN_URL)))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, url, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(first_line), *lines).cast("binary"),
        F.lit(_BLANK_LINE),
    )


def _build_records(pages: DataFrame, timestamp: datetime) -> DataFrame:
    original = F.col("original")
    is_revisit = original.isNotNull() & ~F.col("page_id").eqNullSafe(
        original["page_id"]
    )
    warc_date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    records = pages.withColumns(
        {
            "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "record_id": _record_id(F.col("page_id"), F.col("url")),
            "block": F.concat(_header_block("HTTP/1.1 200 OK", http_headers), body),
        }
    )
    warc_headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("block"),
    }
    content = F.concat(
        _header_block("WARC/1.1", warc_headers), "block", F.lit(_BLANK_LINE)
    )
    return records.select("url", "record_type", "record_id", content.alias("content"))


def _parse_records(members: DataFrame) -> DataFrame:
    """Parse each record into its fields and the payload that follows the WARC and HTTP headers."""
    headers = F.substring_index(
        F.col("content").cast("string"), _BLANK_LINE.decode(), 2
    )
    with_headers = members.select("content", headers.alias("heads"))

    def extract_field(name: str) -> Column:
        return F.regexp_extract("heads", f"\r\nWARC-{name}: ([^\r]*)", 1)

    payload_offset = F.octet_length("heads") + len(_BLANK_LINE)
    payload_length = F.length("content") - payload_offset - len(_BLANK_LINE)
    return with_headers.select(
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("Target-URI").alias("url"),
        extract_field("Type").alias("record_type"),
        extract_field("Record-ID").alias("record_id"),
        extract_field("Refers-To").alias("original_id"),
        extract_field("Refers-To-Target-URI").alias("original_url"),
        F.substring("content", payload_offset + 1, payload_length).alias("payload"),
    )
