"""WARC archives: an exact round trip, and archives that other programs wrote."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from dimweave.llm.warc import chunked, read_warc, unchunked, write_warc

#: Payloads at the borders of the rules: empty, short repeats, long repeats, several segments, and marks of the format inside.
LONG = "é" * 700
PAGES = [
    (1, "http://a.example/é x", None),
    (2, None, ""),
    (3, "http://a.example/\r\nWARC-Type: metadata", "short"),
    (4, "http://a.example/4", "short"),
    (5, "http://a.example/5", LONG),
    (6, "http://a.example/6", LONG),
    (7, "http://a.example/7", LONG),
    (8, "http://a.example/8", "x" * 999),
    (9, "http://a.example/9", "x" * 999),
    (10, "http://a.example/10", "0123456789é" * 9_000),
    (11, "http://a.example/11", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 600),
    (12, "http://a.example/12", "\r\n\r\nWARC/1.1"),
    (-13, "http://a.example/13", "y" * 1000),
    (14, "http://a.example/14", "y" * 1000),
]


@pytest.fixture
def folder(tmp_path):
    return f"file:{tmp_path}/archive"


def test_pages_survive_a_round_trip(spark, folder):
    rows = [(*page, "z") for page in PAGES]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    write_warc(pages, folder)
    for split in ("128m", "3k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            found = {int(r.record_id[:-1].rpartition(":")[2]): r for r in read_warc(spark, folder).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(found) == sorted(page_id for page_id, *_ in PAGES)
        stored = {5: 7, 6: 7, -13: 14}
        for page_id, _, html in PAGES:
            row, payload = found[page_id], (html or "").encode()
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert row.intact
            if page_id in stored:
                assert (row.record_type, row.payload) == ("revisit", None)
                assert row.refers_to == found[stored[page_id]].record_id
            else:
                assert (row.record_type, bytes(row.payload), row.refers_to) == ("response", payload, None)


def test_an_empty_table_gives_an_empty_archive(spark, folder):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_warc(spark, folder).count() == 0


def test_pages_without_an_id_are_kept(spark, folder):
    rows = [(None, "u", "x"), (None, "u", LONG * 20), (None, None, LONG * 20), (3, "u", LONG * 20)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = read_warc(spark, folder).collect()
    assert all(r.intact for r in found)
    assert sorted((r.record_type, r.payload_bytes) for r in found) == [
        ("response", 1), ("response", 28_000), ("revisit", 28_000), ("revisit", 28_000)
    ]


def record(block: bytes, **fields) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records in an order, and with faults, that the writer here never produces."""
    http = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: chunked\r\n\r\n" + b"5;name=x\r\nhello\r\n1\r\n!\r\n0\r\nTrailer: y\r\n\r\n"
    plain = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nnot chunked any more"
    kind = {"Content_Type": "application/http;msgtype=response"}
    parts = [
        record(b"software: x", WARC_Type="warcinfo", WARC_Record_ID="<i>"),
        record(http[60:], WARC_Type="continuation", WARC_Record_ID="<a3>", WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=3,
               WARC_Segment_Total_Length=len(http)),
        record(http[20:60], WARC_Type="continuation", WARC_Record_ID="<a2>", WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=2),
        record(plain, WARC_Type="response", WARC_Record_ID="<b>", **kind),
        record(b"WARC/1.0\r\nquoted", WARC_Type="resource", WARC_Record_ID="<c>"),
        record(b"lost", WARC_Type="continuation", WARC_Record_ID="<d2>", WARC_Segment_Origin_ID="<d>", WARC_Segment_Number=2,
               WARC_Segment_Total_Length=9),
        record(b"changed", WARC_Type="resource", WARC_Record_ID="<e>", WARC_Payload_Digest="sha1:" + "A" * 32),
    ]
    first = record(http[:20], WARC_Type="response", WARC_Record_ID="<a>", WARC_Segment_Number=1, **kind)
    os.makedirs(tmp_path / "crawl")
    (tmp_path / "crawl/1.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "crawl/2.warc").write_bytes(first)
    found = {r.record_id: r for r in read_warc(spark, f"file:{tmp_path}/crawl", version="1.0").collect()}
    payloads = {name: bytes(r.payload) for name, r in found.items()}
    assert payloads == {
        "<i>": b"software: x", "<a>": b"hello!", "<b>": b"not chunked any more", "<c>": b"WARC/1.0\r\nquoted",
        "<d>": b"lost", "<e>": b"changed",
    }
    assert {name for name, r in found.items() if not r.intact} == {"<d>", "<e>"}


def test_chunk_framing():
    for payload in (b"", b"x", b"WARC/WARC/1.1\r\n" * 5, bytes(range(256)) * 40):
        framed = chunked(payload, size=100)
        assert unchunked(framed) == payload
        assert b"WARC/1.1" not in framed
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
