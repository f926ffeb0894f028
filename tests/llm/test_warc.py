"""WARC archives: captures written and read back, and archives by other writers."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from chatstats.llm import queries, warc
from chatstats.session import fresh_dir

PAGES = [
    (1, "http://made.up.example/a b?x=1#top", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (3, "http://[odd", "\r\n\r\nWARC/1.1\r\n\x00 é漢😀"),
    (4, "made\r\nup: header", None),
    (5, "", ""),
    (6, "https://made.up.example", "long " * 400_000),
    (7, "https://made.up.example/7", "<p>same</p>"),
    (7, "https://made.up.example/7", "<p>same</p>"),
    (-8, "https://made.up.example/8", "<p>once</p>"),
]


def expected_rows(pages: list[tuple]) -> set[tuple]:
    contents = {page_id: (html or "").encode() for page_id, _, html in pages}
    rows = set()
    for page_id, content in contents.items():
        first = max(other for other, same in contents.items() if same == content)
        kind = ("response", None) if first == page_id else ("revisit", first)
        rows.add((page_id, len(content), b32encode(sha1(content).digest()).decode(), *kind))
    return rows


@pytest.fixture(scope="module")
def pages(spark):
    rows = [*PAGES, (None, "https://made.up.example/none", "no id")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)


def test_pages_come_back(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    root = fresh_dir(spark, "archives")
    pages.write.parquet(f"{root}/pages.parquet")
    found = [tuple(row) for row in queries.archived_pages(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_rows(PAGES)

    warc.write_archives(pages, f"{root}/warc")
    full = {row["metadata"]["fields"]["page-id"]: row for row in warc.captures(warc.read_archives(spark, f"{root}/warc")).collect()}
    assert len(full) == 8
    for page_id, _, html in PAGES:
        response = full[str(page_id)]["response"]
        assert response["type"] == "revisit" or bytes(response["payload"]).decode() == (html or "")
    assert full["1"]["request"]["fields"] == {"host": "made.up.example"}
    assert full["1"]["request"]["target_uri"] == "http://made.up.example/a%20b?x=1#top"

    pages.where("false").write.parquet(f"{root}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{root}/none").count() == 0


def test_records_of_other_writers(tmp_path, spark):
    def record(kind: str, name: str, body: bytes, *more: str) -> bytes:
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"content-length: {len(body)}"]
        return "\r\n".join(["WARC/1.0", *head, "", ""]).encode() + body + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", "info", b"software: made up\r\n"),
        record("request", "q", b"GET / HTTP/1.1\r\nHost: h\r\n\r\n", http),
        record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody", http, "WARC-Concurrent-To: <q>"),
        record("metadata", "m", b"a: 1\r\n", "Content-Type: application/warc-fields", "WARC-Concurrent-To: <r>"),
        record("response", "alone", b"HTTP/1.1 404 Not Found\r\n\r\n", http),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[3:])))
    found = {row["capture_id"]: row for row in warc.captures(warc.read_archives(spark, str(tmp_path))).collect()}
    assert set(found) == {"<q>", "<alone>"}
    assert bytes(found["<q>"]["response"]["payload"]) == b"body"
    assert found["<q>"]["request"]["record_id"] == "<q>" and found["<q>"]["metadata"]["fields"] == {"a": "1"}
    assert found["<alone>"]["request"] is None and found["<alone>"]["response"]["payload_bytes"] == 0
