"""Web pages as WARC archives, and archives as one row per capture.

A capture is stored as three records: the request, the response and metadata.
They name one another by ``WARC-Concurrent-To``, and reading joins them by it.
A page whose content another page has too is a ``revisit`` without content,
which refers to that page's response.

Every record is a gzip member of its own, and files are bounded in size. They
are written by Spark's text writer, which puts a zero byte after each file's
last member; readers of gzip skip that as padding.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.llm.texts import text_slices

FILE_BYTES = 8 << 20  # compressed; a larger record has a file of its own
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HOST_AND_PATH = re.compile(r"[^:/?#]+://([^/?#]*)([^#]*)")
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD = {
    "record_id": pa.string(),
    "type": pa.string(),
    "concurrent_to": pa.string(),
    "refers_to": pa.string(),
    "target_uri": pa.string(),
    "date": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "payload": pa.binary(),
}
RECORD_DDL = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, fields map<string, string>, payload binary"
)


def record(content: bytes, **headers: str | None) -> bytes:
    """One compressed record; underscores in header names stand for hyphens."""
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}", "", ""])
    return gzip.compress(head.encode() + content + b"\r\n\r\n", 6, mtime=0)


def page_records(row: dict, payload: bytes, date: str) -> Iterator[bytes]:
    """Response or revisit, request and metadata of a page."""
    name = record_name(row["page_id"], row["digest"])
    uri = UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", row["url"] or f"urn:page:{row['page_id']}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    shared = {"WARC_Target_URI": uri, "WARC_Date": date}
    digest = f"sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}"
    answer = {"WARC_Record_ID": name, **shared, "WARC_Payload_Digest": digest, "Content_Type": "application/http; msgtype=response"}
    if row["original"] == row["page_id"]:
        yield record(http + payload, WARC_Type="response", **answer)
    else:
        first = record_name(row["original"], row["digest"])
        yield record(http, WARC_Type="revisit", **answer, WARC_Refers_To=first, WARC_Profile=REVISIT_PROFILE)
    place = HOST_AND_PATH.match(uri)
    host, path = place.groups() if place else ("", uri)
    yield record(
        f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
        WARC_Type="request",
        WARC_Record_ID=f"{name[:-1]}:request>",
        WARC_Concurrent_To=name,
        Content_Type="application/http; msgtype=request",
        **shared,
    )
    yield record(
        f"page-id: {row['page_id']}\r\n".encode(),
        WARC_Type="metadata",
        WARC_Record_ID=f"{name[:-1]}:metadata>",
        WARC_Concurrent_To=name,
        Content_Type="application/warc-fields",
        **shared,
    )


def record_name(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def named_page(record_id: Column) -> Column:
    """The ``page_id`` in a record's name, null for names by other writers."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the captures of ``page_id``, ``url`` and ``html`` to ``folder``.

    Of pages with equal content, the one with the largest id is the response
    and the others are revisits. A null ``html`` is empty content. Rows without
    ``page_id`` are left out, and repeated rows are written once. ``date`` is
    that of all records.
    """
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")
    )
    rows = rows.withColumn("digest", F.sha1("html"))
    # Only ids and digests meet at a digest that many pages share, never their content.
    seen = rows.select("page_id", "digest").distinct()
    originals = seen.groupBy("digest").agg(F.max("page_id").alias("original"))
    captures = rows.join(seen.join(originals, "digest"), ["page_id", "digest"]).dropDuplicates(["page_id", "digest"])

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches, "html"):
            for row, payload in zip(batch.drop_columns(["html"]).to_pylist(), batch.column("html")):
                for member in page_records(row, payload.as_py(), date):
                    held.append(member)
                    size += len(member)
                if size >= FILE_BYTES:
                    yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], names=["value"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], names=["value"])

    contents = captures.select("page_id", "url", "digest", "original", "html").mapInArrow(files, "value binary")
    options = {"lineSep": "\0", "maxRecordsPerFile": 1}
    contents.select(F.col("value").cast("string")).write.options(**options).text(folder)


def header_fields(block: bytes) -> dict[str, str]:
    """``name: value`` lines, with names in lower case."""
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def archive_records(content: bytes) -> Iterator[tuple]:
    """The records of an archive file, compressed or not, as values for ``RECORD``."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip(b"\r\n\0"):
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        head = header_fields(b"".join(lines))
        body = stream.read(int(head["content-length"]))
        kind, payload, size, fields = head.get("warc-type"), body, len(body), {}
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = body.partition(b"\r\n\r\n")
            fields, size = header_fields(http), len(payload)
            if kind == "revisit" and "content-length" in fields:
                size = int(fields["content-length"])
        elif head.get("content-type") == "application/warc-fields":
            fields = header_fields(body)
        if kind == "response":
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")
        yield *(head.get(name) for name in names), size, digest, list(fields.items()), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC files in ``folder``.

    ``payload`` is the content without HTTP headers; ``fields`` has those, or
    the fields of a metadata record. ``payload_bytes`` and ``payload_digest``
    (SHA-1 in base 32) of a revisit are those of the content it refers to.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), RECORD.values())], names=list(RECORD))

        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in archive_records(content.as_py()):
                    rows.append(row)
                    held += len(row[-1]) + 1000
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(read, RECORD_DDL)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the records ``response``, ``request`` and ``metadata``.

    Records belong together if one names the other by ``concurrent_to``, or
    both name a third; that one may name a last one in turn, whose name is the
    ``capture_id``. Missing records are null; of several of one kind, the first by
    name stays. Revisits count as responses, and captures without either
    are left out. Leave out columns of ``records``, such as ``payload``, to
    keep them out of the shuffle.
    """
    links = records.where("concurrent_to IS NOT NULL").select(
        F.col("record_id").alias("named"), F.col("concurrent_to").alias("last")
    )
    named = records.withColumn("named", F.coalesce("concurrent_to", "record_id"))
    tied = named.join(links.dropDuplicates(["named"]), "named", "left").withColumn("capture_id", F.coalesce("last", "named"))
    whole = F.struct(*[name for name in records.columns if name != "concurrent_to"])
    kinds = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    found = tied.groupBy("capture_id").agg(
        *[F.min_by(whole, F.when(F.col("type").isin(types), F.col("record_id"))).alias(kind) for kind, types in kinds.items()]
    )
    return found.where("response IS NOT NULL")
