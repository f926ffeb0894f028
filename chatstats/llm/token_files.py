"""Token ids in compressed files: patched frame-of-reference blocks.

Ids are cut into blocks. A block stores its smallest id, and of every id the
difference to that in as many bits as nearly all of the differences need; the
few larger ones follow in a list of exceptions. A file ends with an index of
where its blocks and documents begin, so any document can be read alone.

File layout, little-endian; every block and the index are followed by one line
feed, which Spark's text writer puts after each row:

    block:  smallest id u32, ids u16, exceptions u16, bits u8, packed
            differences, exception positions u16 each, exception values u32 each
    index:  block starts u64 each, document ids i64 each, ids per document u64
            each, null document ids u8 each, then shard u32, blocks u32,
            documents u32
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.texts import filled, once_per_worker, share, text_slices
from chatstats.llm.word_tokens import WordEncoder

BLOCK_IDS = 1024
PACKED_SHARE = 95
FILE_TEXT_BYTES = 256 << 20
BLOCK_HEAD = "<IHHB"
INDEX_TAIL = "<III"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,535 ids."""
    low = ids.min()
    over = (ids - low).astype("<u4")
    at = (len(over) * PACKED_SHARE - 1) // 100
    bits = int(np.partition(over, at)[at]).bit_length()
    exceptions = np.flatnonzero(over >> np.uint32(bits)) if bits < 32 else np.empty(0, np.int64)
    columns = np.unpackbits(over.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :bits]
    return b"".join(
        [
            struct.pack(BLOCK_HEAD, low, len(ids), len(exceptions), bits),
            np.packbits(columns, bitorder="little").tobytes(),
            exceptions.astype("<u2").tobytes(),
            over[exceptions].tobytes(),
        ]
    )


def unpack_block(block: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    low, count, n_exceptions, bits = struct.unpack_from(BLOCK_HEAD, block, start)
    start += struct.calcsize(BLOCK_HEAD)
    packed = np.frombuffer(block, np.uint8, (count * bits + 7) // 8, start)
    columns = np.zeros((count, 32), np.uint8)
    columns[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    over = np.packbits(columns, bitorder="little").view("<u4")
    start += len(packed)
    positions = np.frombuffer(block, "<u2", n_exceptions, start)
    over[positions] = np.frombuffer(block, "<u4", n_exceptions, start + 2 * n_exceptions)
    return over + np.uint32(low)


def write_token_files(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int, shards: int | None = None
) -> None:
    """Write the ids of all whole texts to ``folder``, in ascending order of ``doc_id``.

    Each document's ids are followed by ``end_id``; null and empty texts have
    that alone. Null document ids come first, and repeated rows are written
    each. A file holds a range of document ids. ``shards`` sets the number of
    files; by default it is that of Spark's shuffle partitions, or more where
    files would otherwise hold over 256 MB of text on average.
    """
    definition = share(documents.sparkSession.sparkContext, Path(tokenizer_path).read_text("utf-8"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(definition, WordEncoder)
        left = np.empty(0, "<u4")
        starts, names, sizes, position = [], [], [], 0

        for batch in text_slices(batches):
            ids, bounds = encoder.encode(filled(batch))
            ids = np.insert(ids, bounds[1:], end_id)
            names.append(batch.column("doc_id").cast(pa.int64()))
            sizes.append(np.diff(bounds) + 1)
            left = np.concatenate([left, ids])
            whole = len(left) - len(left) % BLOCK_IDS
            blocks = [pack_block(left[at : at + BLOCK_IDS]) for at in range(0, whole, BLOCK_IDS)]
            left = left[whole:]
            for block in blocks:
                starts.append(position)
                position += len(block) + 1
            yield pa.record_batch([pa.array(blocks, pa.binary())], names=["value"])
        if names:
            last = [pack_block(left)] if len(left) else []
            starts += [position] * len(last)
            doc_ids = pa.chunked_array(names)
            index = b"".join(
                [
                    np.array(starts, "<u8").tobytes(),
                    doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                    np.concatenate(sizes).astype("<u8").tobytes(),
                    doc_ids.is_null().to_numpy().astype(np.uint8).tobytes(),
                    struct.pack(INDEX_TAIL, TaskContext.get().partitionId(), len(starts), len(doc_ids)),
                ]
            )
            yield pa.record_batch([pa.array([*last, index], pa.binary())], names=["value"])

    rows = documents.select("doc_id", "text")
    if shards is None:
        total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        needed = -(-total // FILE_TEXT_BYTES)
        shards = needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
    spread = rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")
    blocks = spread.sortWithinPartitions("doc_id").mapInArrow(write, "value binary")
    blocks.select(F.col("value").cast("string")).write.text(folder)


def file_documents(content: bytes) -> Iterator[tuple[int, int | None, int, np.ndarray]]:
    """Shard, document id, position in the shard and ids of each document of a file."""
    shard, n_blocks, n_docs = struct.unpack_from(INDEX_TAIL, content, len(content) - 1 - struct.calcsize(INDEX_TAIL))
    at = len(content) - 1 - struct.calcsize(INDEX_TAIL) - n_docs * 17 - n_blocks * 8
    starts = np.frombuffer(content, "<u8", n_blocks, at)
    doc_ids = np.frombuffer(content, "<i8", n_docs, at + 8 * n_blocks)
    sizes = np.frombuffer(content, "<u8", n_docs, at + 8 * (n_blocks + n_docs)).astype(np.int64)
    nulls = np.frombuffer(content, np.uint8, n_docs, at + 8 * (n_blocks + 2 * n_docs))
    ends = np.cumsum(sizes)
    block, first, ids = 0, 0, np.empty(0, "<u4")  # ids from position ``first`` on
    for doc_id, null, size, end in zip(doc_ids.tolist(), nulls, sizes.tolist(), ends.tolist()):
        parts = [ids[end - size - first :]]
        held = first + len(ids)
        while held < end:
            parts.append(unpack_block(content, int(starts[block])))
            held += len(parts[-1])
            block += 1
        ids, first = np.concatenate(parts) if len(parts) > 1 else parts[0], end - size
        yield shard, None if null else doc_id, end - size, ids[:size]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files in ``folder``: ``shard``, ``doc_id``, ``position``, ``token_ids``.

    ``position`` counts the ids before the document in its file; ``token_ids``
    holds four little-endian bytes an id. Shards are in the order of doc_id.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "doc_id", "position", "token_ids"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for *place, ids in file_documents(content.as_py()):
                    rows.append((*place, ids.tobytes()))
                    held += len(ids)
                    if held > 1 << 20:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("doc_id", T.LongType()),
            T.StructField("position", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )
    return files.mapInArrow(read, schema)
