"""Exact token counts, with huge documents encoded in overlapping chunks.

A huge text is encoded chunk by chunk, each chunk beginning inside the one
before. Where both encodings place a token border beside white space, the
tokenizer must split there in the whole text too, so the two are spliced at
that border. If the overlap has no such border, it is widened, in the end to
the whole chunk before. Memory thus follows the chunk, not the document,
unless a text has no white space to cut at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatstats.llm.texts import filled, once_per_worker, share, text_slices
from chatstats.llm.word_tokens import WordEncoder

WHITE_SPACE = " \t\n\r\x0b\x0c"

#: Ids, and the first and last offset of each id's characters.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def splice_point(text: str, left: Encoded, right: Encoded, start: int, end: int) -> int | None:
    """The last offset between ``start`` and ``end`` where both encodings must split.

    Both must have the same ids from the first word that begins in the overlap
    up to that offset; that shows that they are in step.
    """
    cuts = [at for at in range(start + 1, end) if text[at - 1] in WHITE_SPACE and text[at] not in WHITE_SPACE]
    if len(cuts) < 2:
        return None
    first, last = cuts[0], cuts[-1]
    spans = []
    for ids, begins, ends in (left, right):
        if np.any((begins < last) & (ends > last)):
            return None
        spans.append(ids[(begins >= first) & (ends <= last)])
    return last if np.array_equal(*spans) else None


def encode_in_chunks(
    encode: Callable[[str], Encoded], text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[np.ndarray]:
    """The ids of a whole text, in parts.

    ``encode`` gives ids with their offsets in the string that it is given.
    """

    def chunk(start: int, end: int) -> Encoded:
        ids, begins, ends = encode(text[start:end])
        return ids, begins + start, ends + start

    start, end = 0, min(len(text), chunk_chars)
    left = chunk(start, end)
    while end < len(text):
        overlap = overlap_chars
        while True:
            begin = max(start, end - overlap)
            stop = min(len(text), end + max(chunk_chars, end - begin))
            right = chunk(begin, stop)
            cut = start if begin == start else splice_point(text, left, right, begin, end)
            if cut is not None:
                break
            overlap *= 2
        ids, _, ends = left
        yield ids[ends <= cut]
        left = tuple(part[right[1] >= cut] for part in right)
        start, end = cut, stop
    yield left[0]


class TokenCounter:
    def __init__(self, definition: str, chunk_chars: int, overlap_chars: int):
        self.words = WordEncoder(definition)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars

    def with_offsets(self, text: str) -> Encoded:
        found = self.words.tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        return np.array(found.ids, np.int64), offsets[:, 0], offsets[:, 1]

    def count(self, texts: pa.Array) -> np.ndarray:
        huge = pc.greater(pc.utf8_length(texts), self.chunk_chars)
        _, bounds = self.words.encode(pc.if_else(huge, "", texts))
        counts = np.diff(bounds)
        for row in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
            parts = encode_in_chunks(
                self.with_offsets, texts[int(row)].as_py(), self.chunk_chars, self.overlap_chars
            )
            counts[row] = sum(map(len, parts))
        return counts


def token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    No begin, end or other special tokens are added. Null and empty texts have
    no bytes and no tokens; repeated rows are counted each. ``over_limit`` says
    whether a text has more than ``limit`` tokens.
    """
    definition = share(documents.sparkSession.sparkContext, Path(tokenizer_path).read_text("utf-8"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker(
            definition, lambda text: TokenCounter(text, chunk_chars, overlap_chars)
        )
        for batch in text_slices(batches):
            texts = filled(batch)
            n_tokens = counter.count(texts)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(n_tokens > limit),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select("doc_id", "text")
    schema = T.StructType(
        [
            rows.schema["doc_id"],
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("over_limit", T.BooleanType()),
        ]
    )
    return rows.mapInArrow(count, schema)
