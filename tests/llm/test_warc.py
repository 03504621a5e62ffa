"""Archives are valid WARC, and the index covers every capture. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyloom.llm.capture_index import url_key
from keyloom.llm.gzip_members import read_members, write_members
from keyloom.llm.warc import WarcArchive
from keyloom.runtime import materialize, setting
from tests.llm.corpus import SCHEMAS, with_conflicting_columns
from tests.support import assert_rows, create_df, to_tuples

LARGE, SMALL = "é" * 500, "s" * 999
PAGES = [
    (1, "http://a.example.com/1", LARGE),
    (3, "http://b.example.com/x y\r\nWARC-Type: fake", LARGE),
    (2, "http://a.example.com/1", LARGE),
    (None, "http://example.org/none", LARGE),
    (4, None, SMALL),
    (5, "", SMALL),
    (6, "http://例え.example/😀 ", None),
    (7, "http://example.org/" + "p" * 500, "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (8, "http://example.org/" + "p" * 501, "long " * 600_000),
    *[(9, "http://example.org/twice", "t" * 1_000)] * 2,
    (0, "http://example.org/twice", "t" * 1_000),
    *(
        (n, "http://hot.example.net/" if n % 2 else f"https://example.net/{n}", str(n))
        for n in range(10, 90)
    ),
]
REVISITS = {1: 3, 2: 3, None: 3, 0: 9}


@pytest.fixture(scope="module", params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def archive(request, spark, tmp_path_factory):
    pages = with_conflicting_columns(
        create_df(spark, SCHEMAS["pages"], PAGES), "payload digest file offset key"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        new_archive = WarcArchive(str(tmp_path_factory.mktemp("web archive")))
        yield new_archive.write(
            pages, datetime(2024, 1, 2, tzinfo=timezone.utc), block_lines=4
        )


def test_all_pages_round_trip_through_index(spark, archive):
    records = archive.read(
        archive.captures_of(create_df(spark, SCHEMAS["pages"], PAGES))
    )
    expected = [
        (
            page_id,
            "revisit" if page_id in REVISITS else "response",
            REVISITS.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    assert_rows(records.drop("url"), expected)


def test_reference_reader_parses_well_formed_records(archive):
    records = []
    for path in Path(archive.folder).glob("warc/*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = dict(
                line[:-2].decode().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
            assert headers["WARC-Date"] == "2024-01-02T00:00:00Z"
            records.append((headers, block.split(b"\r\n\r\n", 1)[1]))
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert len(records) == len(PAGES)
    for headers, payload in records:
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            payload = payloads[headers["WARC-Refers-To"]]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )


def test_lookups_by_url_and_by_prefix(spark, archive):
    urls = [
        "http://hot.example.net/",
        "https://example.net/10",
        "http://example.net/10",
        "zz",
        "!",
    ]
    captures = archive.captures_of(create_df(spark, "url string", zip(urls * 2)))
    assert_rows(captures.groupBy("url").count(), [(urls[0], 40), (urls[1], 1)])
    assert (
        archive.captures_under(
            create_df(spark, "prefix string", [("com,example,",), (None,)])
        ).count()
        == 3
    )


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    pages = create_df(
        spark,
        SCHEMAS["pages"],
        [(n, f"http://example.com/{n:02d}", "x") for n in range(40)],
    )
    written_archive = WarcArchive(str(tmp_path)).write(pages.coalesce(1), block_lines=4)
    # Deliberately corrupt the second half of each file.
    for path in (*tmp_path.glob("warc/*.gz"), *tmp_path.glob("index/*.cdxj.gz")):
        data = path.read_bytes()
        path.write_bytes(data[: len(data) // 2].ljust(len(data), b"?"))
    assert_rows(
        written_archive.read(
            written_archive.captures_of(pages.filter("page_id = 1"))
        ).select("payload"),
        [(b"x",)],
    )


def test_existing_archive_is_not_overwritten(spark, archive):
    paths_before = sorted(Path(archive.folder).rglob("*"))
    with pytest.raises(FileExistsError):
        archive.write(create_df(spark, SCHEMAS["pages"], PAGES[:1]))
    assert sorted(Path(archive.folder).rglob("*")) == paths_before


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            to_tuples(
                create_df(spark, "url string", zip(expected_keys)).select(
                    "url", url_key(F.col("url"))
                )
            )
        )
        == expected_keys
    )


def test_files_roll_over_and_retry_preserves_earlier_output(spark, tmp_path):
    df = spark.range(30, numPartitions=1).selectExpr(
        "id", "CAST(CAST(id AS string) AS binary) content"
    )
    write_df = write_members(df, tmp_path.as_uri(), ".gz", file_bytes=200)
    first_attempt_df = materialize(write_df)
    _ = materialize(write_df)
    assert first_attempt_df.select("file").distinct().count() == 3
    assert_rows(
        read_members(first_attempt_df, tmp_path.as_uri()).select("id", "content"), df
    )
