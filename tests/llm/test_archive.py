"""Tests that records round-trip byte for byte through the archive and WARC files. All test data is synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PySparkException

from dealscope.llm import archive
from dealscope.llm.archive import Archive, page_index
from dealscope.llm.exact_dedup import DigestCollision
from dealscope.llm.warc import header_field, read_warc, write_warc
from dealscope.sources.store import NotPublished
from tests.llm.support import sorted_rows

FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r"
)
PAGES = [
    (1, "http://a.example/", "<p>é😀</p>"),
    (3, "http://b.example/", "<p>é😀</p>"),
    (2, None, "<p>é😀</p>"),
    (None, "http://c.example/", "<p>é😀</p>"),
    (4, "", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/a b\r\nWARC-Type: revisit", FAKE_WARC_RECORD),
    (7, "http://f.example/", "line\r\n\n\r\0" * 300_000),
    (8, "http://g.example/", "twice"),
    (8, "http://g.example/", "twice"),
]


def stored(spark, path, rows, **options) -> Archive:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    page_archive = Archive(spark, str(path))
    page_archive.store_pages(
        pages_df.selectExpr("*", "1 AS payload", "2 AS address", "3 AS size"), **options
    )
    return page_archive


def export_and_read_back(spark, source: Archive, path):
    write_warc(source.records(), str(path))
    return read_warc(spark, str(path))


def parse_warc_records(data: bytes) -> list[tuple[dict, bytes]]:
    """Parse each record into its header fields and content block, following the WARC standard."""
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and data[length : length + 4] == b"\r\n\r\n"
        )
        records.append((fields, data[:length]))
        data = data[length + 4 :]
    return records


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    source = stored(spark, tmp_path / "store", PAGES)
    records_df = export_and_read_back(spark, source, tmp_path / "warc")
    assert sorted_rows(records_df) == sorted_rows(source.records())
    assert source.payloads.read().count() == 5

    expected = []
    for (page_id, _, html), refers_to in zip(
        PAGES, [3, None, 3, 3, 5, None, None, None, None, 8]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if refers_to else "response",
                refers_to,
            )
        )
    assert sorted_rows(page_index(records_df).drop("url")) == sorted_rows(expected)

    exported_records = parse_warc_records(
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in (tmp_path / "warc").glob("*.gz")
        )
    )
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in exported_records}
    assert len(fields_by_id) == len(PAGES) and all(
        re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in fields_by_id
    )
    for fields, block in exported_records:
        if fields["WARC-Type"] == "revisit":
            assert (
                fields_by_id[fields["WARC-Refers-To"]]["WARC-Payload-Digest"]
                == fields["WARC-Payload-Digest"]
            )
            assert block.index(b"\r\n\r\n") == len(block) - 4


def test_payloads_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    index_df = page_index(stored(spark, tmp_path, PAGES, min_revisit_bytes=6).records())
    assert sorted_rows(
        index_df.filter("record_type = 'revisit'").select("page_id")
    ) == [(1,), (2,), (None,)]


def test_imported_records_preserve_exact_headers(spark, tmp_path):
    http_response = b"HTTP/1.0 404 Nope\r\nX-Odd:  spaced \xff\r\n\r\n" + bytes(
        range(256)
    )
    blocks = [
        (b"application/warc-fields", b"a: b\r\n\r\nc"),
        *[(b"application/http;msgtype=response", http_response)] * 3,
    ]
    originals = [
        b"WARC/1.0\r\nx-n:%d\r\ncontent-type:%s\r\ncontent-length:\t%d\r\n\r\n%s"
        % (min(n, 2), content_type, len(block), block)
        for n, (content_type, block) in enumerate(blocks)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in originals)
    )
    source = Archive(spark, str(tmp_path / "store"))
    source.store_records(read_warc(spark, str(tmp_path / "in")))
    assert sorted(
        map(b"".join, export_and_read_back(spark, source, tmp_path / "out").collect())
    ) == sorted(originals)
    assert source.payloads.read().count() == 2


def test_detects_corruption_and_digest_collisions(spark, tmp_path, monkeypatch):
    source = stored(spark, tmp_path / "store", PAGES[:1])
    corrupted_archive = Archive(spark, str(tmp_path / "copy"))
    # Check a copy of the archive with a deliberately corrupted payload, then a truncated file.
    corrupted_archive.headers.append(source.headers.read())
    corrupted_archive.payloads.append(
        source.payloads.read().selectExpr("address", "witness", "X'00' AS payload")
    )
    with pytest.raises(PySparkException, match="missing or damaged"):
        corrupted_archive.records().collect()
    (tmp_path / "cut.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(PySparkException, match="ends inside"):
        read_warc(spark, str(tmp_path / "cut.gz")).collect()
    monkeypatch.setattr(archive, "ADDRESS", "X'00'")
    with pytest.raises(DigestCollision):
        stored(spark, tmp_path / "collided", PAGES)
    intact_archive = stored(spark, tmp_path / "collided", PAGES[:1])
    with pytest.raises(DigestCollision):
        stored(spark, tmp_path / "collided", PAGES[-1:])
    assert [
        record.payload.decode() for record in intact_archive.records().collect()
    ] == [PAGES[0][2]]


def test_incremental_crawl_stores_only_new_payloads_and_exports_independently(
    spark, tmp_path
):
    june_pages = [
        PAGES[0],
        (20, "http://h.example/", "new"),
        (21, "http://i.example/", "new"),
    ]
    stored(spark, tmp_path / "store", PAGES[:1], crawl="may")
    for _ in range(2):
        source = stored(spark, tmp_path / "store", june_pages, crawl="june")
    assert sorted(row.payload.decode() for row in source.payloads.read().collect()) == [
        PAGES[0][2],
        "new",
    ]
    assert (
        source.records().select(header_field("WARC-Record-ID")).distinct().count()
        == source.records().count()
        == 4
    )
    index_df = page_index(source.records("june")).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert sorted_rows(index_df) == [(1, 13, None), (20, 3, 21), (21, 3, None)]
    with pytest.raises(NotPublished):
        source.records("july")


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    payloads = [b"", b"\0", b"x" * (1 << 24), b"last"]
    records = [
        (b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload), payload)
        for payload in payloads
    ]
    records_df = spark.createDataFrame(
        records, "header binary, payload binary"
    ).coalesce(1)
    write_warc(records_df, str(tmp_path / "warc"))
    [file] = (tmp_path / "warc").glob("part-*.warc.gz")
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        header + payload + b"\r\n\r\n" for header, payload in records
    ]
    assert (
        list(map(tuple, read_warc(spark, str(tmp_path / "warc")).collect())) == records
    )
    with pytest.raises(FileExistsError):
        write_warc(records_df, str(tmp_path / "warc"))


def test_empty_input(spark, tmp_path):
    assert (
        page_index(
            export_and_read_back(
                spark, stored(spark, tmp_path / "store", []), tmp_path / "warc"
            )
        ).count()
        == 0
    )
