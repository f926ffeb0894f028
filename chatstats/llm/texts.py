"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text, so memory stays bounded.

    A slice holds at least one row; a longer text makes a slice of its own.
    ``column`` has the texts, or their sizes as numbers.
    """
    for batch in batches:
        sizes = batch.column(column)
        if not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        sizes = pc.fill_null(sizes, 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def filled(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The batch's texts, null ones as empty."""
    return pc.fill_null(batch.column(column), "")


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes, null ones as empty."""
    return filled(batch, column).cast(pa.binary()).to_pylist()


def share(context: SparkContext, value: Any) -> Broadcast:
    """Broadcast a value of bounded size for ``once_per_worker``."""
    return context.broadcast({"value": value})


def once_per_worker(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What ``make`` builds from a shared value, kept for the Python worker's later tasks.

    A worker reads a broadcast value once and serves many tasks, so what is
    costly to build (a loaded tokenizer, a cache of words) is kept beside it.
    """
    kept = shared.value
    if "made" not in kept:
        kept["made"] = make(kept["value"])
    return kept["made"]
