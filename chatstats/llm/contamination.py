"""Benchmark items inside documents: MinHash containment search, then an exact check.

An item is contained in a document if the document has most of the item's
distinct word shingles. A short item in a long document has almost no Jaccard
similarity to it, so whole-document signatures do not find it. Instead items
are partitioned by size, and each keeps as many of its smallest shingle hashes
as its partition's largest item may miss, plus one: a document that contains
the item must have one of these. Documents are searched for all of them at
once, and the shingles of each hit are compared as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.texts import filled, share, once_per_worker, text_slices

SHINGLE_WORDS = 5
MIN_ITEM_WORDS = 3
MIN_CONTAINMENT = 0.8
BLOCK_ITEMS = 20_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
# Scripts without spaces between words; each of their characters counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Words in lower case, with ASCII punctuation taken as white space."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), pattern="[[:punct:]]+", replacement=" ")
    spaced = pc.replace_substring_regex(spaced, pattern=UNSPACED, replacement=r" \1 ")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))


def shingle_hashes(words: pa.Array, size: int) -> np.ndarray:
    """A hash for the ``size`` words that begin at each word, as if all words were one text."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    if len(words) < size:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy(zero_copy_only=False)]
    count = len(hashes) - size + 1
    mixed = hashes[:count].copy()
    for at in range(1, size):
        mixed *= MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[at : at + count]
    return mixed


def shingles(words: list[str], size: int) -> set[str]:
    return {" ".join(words[at : at + size]) for at in range(len(words) - size + 1)}


@dataclass
class ItemSearch:
    """Finds items in texts. ``items`` holds pairs of id and text."""

    items: list[tuple]
    min_containment: float
    shingles: list[set[str]] = field(init=False)

    def __post_init__(self):
        texts = pa.array([text or "" for _, text in self.items], pa.string())
        words = plain_words(texts).to_pylist()
        # An item of fewer words than a shingle is one shingle.
        self.sizes = [min(len(w), SHINGLE_WORDS) for w in words]
        self.shingles = [shingles(w, size) if size >= MIN_ITEM_WORDS else set() for w, size in zip(words, self.sizes)]
        partitions = defaultdict(list)
        for number, found in enumerate(self.shingles):
            if found:
                partitions[len(found).bit_length()].append(number)
        self.by_hash: dict[int, list[int]] = defaultdict(list)
        for members in partitions.values():
            largest = max(len(self.shingles[number]) for number in members)
            sketch = largest - int(np.ceil(largest * self.min_containment - 1e-9)) + 1
            for number in members:
                for value in np.unique(shingle_hashes(pa.array(words[number], pa.string()), self.sizes[number]))[:sketch]:
                    self.by_hash[int(value)].append(number)
        self.hashes = np.array(sorted(self.by_hash), np.uint64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Row of the text, number of the item, and how many of its shingles the text has."""
        words = plain_words(texts)
        flat = words.flatten()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        candidates = defaultdict(set)
        for size in {size for size, found in zip(self.sizes, self.shingles) if found}:
            hashes = shingle_hashes(flat, size)
            maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
            maybe = maybe[np.isin(hashes[maybe], self.hashes)]
            rows = np.searchsorted(bounds, maybe, side="right") - 1
            for row, value in zip(rows.tolist(), hashes[maybe].tolist()):
                candidates[row].update(self.by_hash[value])
        for row, numbers in sorted(candidates.items()):
            text = words[row].as_py()
            own = {size: shingles(text, size) for size in {self.sizes[number] for number in numbers}}
            for number in sorted(numbers):
                shared = len(self.shingles[number] & own[self.sizes[number]])
                if shared >= self.min_containment * len(self.shingles[number]) - 1e-9:
                    yield row, number, shared


def item_blocks(benchmark: DataFrame, block_items: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_items``, so that no broadcast outgrows a block."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = -(-items.count() // block_items)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.collect()]


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Each pair of a document and an item in it: ``doc_id``, ``item_id``, ``containment``.

    An item is in a document if the whole text has at least ``min_containment``
    of the item's distinct five-word shingles; case and ASCII punctuation do
    not count. An item of three or four words has to be there as it is; shorter
    ones are too common to show a leak and are never found, and neither are null
    or empty texts. In scripts without spaces, characters count as words. Repeated rows of
    ``documents`` give a row each; repeated items give one. Every block of
    items reads the documents once.
    """
    rows = documents.select("doc_id", "text")
    schema = T.StructType(
        [rows.schema["doc_id"], benchmark.schema["item_id"], T.StructField("containment", T.DoubleType())]
    )
    context = documents.sparkSession.sparkContext

    def search_block(items: list[tuple]) -> DataFrame:
        shared = share(context, items)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            engine = once_per_worker(shared, lambda value: ItemSearch(value, min_containment))
            for batch in text_slices(batches):
                found = list(engine.search(filled(batch)))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array([row for row, _, _ in found], pa.int64())),
                        pa.array([engine.items[number][0] for _, number, _ in found], item_type),
                        pa.array([n / len(engine.shingles[number]) for _, number, n in found], pa.float64()),
                    ],
                    names=schema.names,
                )

        return rows.mapInArrow(search, schema)

    item_type = pa.string() if isinstance(schema["item_id"].dataType, T.StringType) else pa.int64()
    found = [search_block(items) for items in item_blocks(benchmark, block_items)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """The documents that contain no item, with all their columns; see ``contained_items``."""
    context = documents.sparkSession.sparkContext

    def drop_block(rest: DataFrame, items: list[tuple]) -> DataFrame:
        shared = share(context, items)

        def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            engine = once_per_worker(shared, lambda value: ItemSearch(value, min_containment))
            for batch in text_slices(batches):
                clean = np.ones(len(batch), bool)
                clean[[row for row, _, _ in engine.search(filled(batch))]] = False
                yield batch.filter(pa.array(clean))

        return rest.mapInArrow(drop, rest.schema)

    return reduce(drop_block, item_blocks(benchmark, block_items), documents)
