"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in few bits agree in most of their eight bytes.
An inverted index therefore lists fingerprints under the bytes they hold at
certain positions. The equal bytes of pairs that meet there are tallied; pairs
that reach the number which the distance guarantees have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.components import connected_components
from chatstats.llm.texts import filled, text_slices
from chatstats.session import materialize

HASH_SEED = 42
BYTES = 8
LIST_ROWS = 2048
BROADCAST_ROWS = 1_000_000  # of an id, a count and a flag: some 40 MB in memory


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    A text of fewer words is one shingle.
    """
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(joined[start:end], HASH_SEED)
            for start, end in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
        ],
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    common = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(common, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, beside: str = "doc_id") -> DataFrame:
    """The column ``beside`` and the ``fingerprint`` (a long) of every whole text; A-Z count as a-z."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.ascii_lower(filled(batch)).cast(pa.binary())
            found = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
            yield pa.record_batch([batch.column(beside), pa.array(found, pa.int64())], names=[beside, "fingerprint"])

    rows = documents.select(beside, "text")
    return rows.mapInArrow(compute, T.StructType([rows.schema[beside], T.StructField("fingerprint", T.LongType())]))


def byte_at(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(255)


def linking_pairs(prints: np.ndarray, lists: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows to link, so that rows are connected as all near rows of the same list would connect them.

    ``lists`` says which list each row is in; a list's rows follow each other.
    Of every pair in a list, the equal bytes are tallied. Pairs that reach the
    number which ``max_bits`` guarantees have their bits compared. A near pair
    is returned only if no earlier ones connect it, so there are fewer links
    than rows.
    """
    group = np.arange(len(prints))
    found = [(group[:0], group[:0])]
    first, distance = group, 0
    while len(first):
        distance += 1
        first = first[first + distance < len(prints)]
        first = first[lists[first] == lists[first + distance]]
        differing = (prints[first] ^ prints[first + distance]).view(np.uint64)
        tally = np.count_nonzero(differing.view(np.uint8).reshape(-1, BYTES) == 0, axis=1)
        enough = tally >= BYTES - max_bits
        a = first[enough][np.bitwise_count(differing[enough]) <= max_bits]
        b = a + distance
        while len(a := a[apart := group[a] != group[b]]):
            b = b[apart]
            high, at = np.unique(np.maximum(group[a], group[b]), return_index=True)
            group[high] = np.minimum(group[a], group[b])[at]
            found.append((a[at], b[at]))
            while np.any((above := group[group]) != group):
                group = above
    return tuple(np.concatenate(side) for side in zip(*found))


def near_links(distinct: DataFrame, max_bits: int, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect fingerprints as those within ``max_bits`` bits are connected.

    Takes distinct values of ``fingerprint``. Bits that differ touch at most
    ``max_bits`` bytes, so the others are equal; of any ``max_bits + 3``
    positions, three are. The index has one entry for every three of these
    positions, which keeps its lists short. A list of over ``list_rows`` rows
    is cut into parts, and each two parts are searched together by one task.
    There are fewer links than rows searched, however many fingerprints are
    alike. ``max_bits`` may be 0 to 5.
    """
    if not 0 <= max_bits <= BYTES - 3:
        raise ValueError("max_bits must be 0 to 5")
    value = F.col("fingerprint")
    entries = [
        reduce(lambda key, position: key * 256 + byte_at(value, position), places, F.lit(number).cast("long"))
        for number, places in enumerate(combinations(range(max_bits + 3), 3))
    ]
    index = distinct.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))
    shared = index.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / list_rows)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    partners = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda other: F.xxhash64("entry", F.least(own, other), F.greatest(own, other)),
    )
    searched = index.join(shared, "entry").select("fingerprint", F.explode(partners).alias("list"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, lists = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(end: int) -> pa.RecordBatch:
            a, b = linking_pairs(prints[:end], lists[:end], max_bits)
            return pa.record_batch([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

        for batch in batches:
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
            lists = np.concatenate([lists, batch.column("list").to_numpy()])
            # The last list may go on in the next batch.
            if len(lists) and (end := int(np.argmax(lists == lists[-1]))):
                yield links(end)
                prints, lists = prints[end:], lists[end:]
        yield links(len(prints))

    return searched.repartition("list").sortWithinPartitions("list").mapInArrow(search, "a long, b long")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """The group of every ``fingerprint``: ``lead``, its smallest fingerprint, and
    ``component_id``, the smallest ``doc_id`` in it (null if it has none)."""
    heads = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head")))
    linked = connected_components(near_links(heads, max_bits))
    members = materialize(
        heads.join(linked, heads["fingerprint"] == linked["node"], "left").select(
            "fingerprint", "head", F.coalesce("component", "fingerprint").alias("lead")
        )
    )
    return members.join(members.groupBy("lead").agg(F.min("head").alias("component_id")), "lead").drop("head")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest document id reachable over links,
    the document's own included. Texts without words have fingerprint 0 and
    are linked like any other. Equal fingerprints are searched for once, and
    repeated rows come back each. A row without a document id gets the group
    of its text, null if no row with an id is in it.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    groups = fingerprint_groups(prints, max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The first document of each near-duplicate group, with all its columns.

    That is the one with the smallest id; of repeated rows one stays. Of a
    group in which no row has an id, one row with its smallest fingerprint stays.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    groups = materialize(fingerprint_groups(prints, max_bits))
    rows_by_id = (
        prints.where("doc_id IS NOT NULL")
        .join(groups, "fingerprint")
        .groupBy(F.col("doc_id").alias("named"))
        .agg(F.count("*").alias("times"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    )
    # Most documents stay and occur once. Joining the others alone spares the texts a shuffle.
    others = materialize(rows_by_id.where("times > 1 OR NOT first"))
    if others.count() <= BROADCAST_ROWS:
        others = F.broadcast(others)
    several = others.where("first")
    single = documents.where("doc_id IS NOT NULL").join(others, documents["doc_id"] == others["named"], "left_anti")
    repeated = documents.join(several, documents["doc_id"] == several["named"], "left_semi").dropDuplicates(["doc_id"])

    unnamed = documents.where("doc_id IS NULL").select("text", F.struct("*").alias("row"))
    leads = groups.where("component_id IS NULL AND fingerprint = lead").select("fingerprint")
    unknown = fingerprints(unnamed, shingle_words, "row").join(leads, "fingerprint", "left_semi")
    return single.union(repeated).union(unknown.dropDuplicates(["fingerprint"]).select("row.*"))
