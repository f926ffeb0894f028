"""Quality rules: word and repetition counts, and bands of compression ratios.

Repetitive text compresses far better than prose, random text hardly at all.
A document is rejected if its Zstandard ratio leaves the band for its length,
or if too many of its fixed-size chunks leave theirs; the chunks find a bad
part that the rest of a long document would hide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatstats.llm.texts import filled, text_slices

#: From so many bytes on: the lowest and the highest ratio of raw to compressed size.
#: Short texts carry the frame's overhead and have little to repeat.
BANDS = (
    (0, 0.0, 2.5),
    (256, 1.1, 2.5),
    (1024, 1.3, 3.0),
    (4096, 1.4, 3.5),
    (16384, 1.4, 4.5),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def in_band(raw: bytes, ratio: float) -> bool:
    _, low, high = max(band for band in BANDS if band[0] <= len(raw))
    return low <= ratio <= high


def compresses_normally(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks out of their band, and the verdict."""
    if not raw:
        return 0.0, 0.0, True

    def ratio(part: bytes) -> float:
        return len(part) / len(compressor.compress(part))

    whole = ratio(raw)
    chunks = [raw[at : at + CHUNK_BYTES] for at in range(0, len(raw), CHUNK_BYTES)]
    bad = sum(not in_band(chunk, ratio(chunk)) for chunk in chunks) / len(chunks)
    return whole, bad, in_band(raw, whole) and bad <= MAX_BAD_CHUNKS


def repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in windows of eight words found twice or more in it.

    ``codes`` numbers the words of all texts, ``bounds`` says where each text's
    begin. Windows get exact numbers by joining pairs: of words, of twos, of fours.
    """
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= WINDOW_WORDS:
        numbers, width = codes.astype(np.int64), 1
        while width < WINDOW_WORDS:
            pairs = numbers[:-width] * (numbers.max() + 1) + numbers[width:]
            numbers, width = np.unique(pairs, return_inverse=True)[1], 2 * width
        whole = np.flatnonzero(texts[: len(numbers)] == texts[WINDOW_WORDS - 1 :])
        keys = texts[whole] * (numbers.max() + 1) + numbers[whole]
        _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
        starts = whole[count[at] > 1]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW_WORDS, -1)
    return np.bincount(texts[np.cumsum(covered[:-1]) > 0], minlength=len(bounds) - 1)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines, bounds = split.flatten(), list_bounds(split)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    keys = owner * (len(lines) + 1) + codes
    return np.bincount(owner[full], minlength=len(texts)) - np.bincount(
        np.unique(keys[full]) // (len(lines) + 1), minlength=len(texts)
    )


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``; ``base_failed`` if a text has too few
    words or too many repeated ones; ``kept`` if it has not and its compression
    ratios are in their bands; and those: ``ratio`` (0 for an empty text) and
    ``bad_chunks``. Null texts count as empty; repeated rows are judged each.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in text_slices(batches):
            texts = filled(batch)
            split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
            words, bounds = split.flatten(), list_bounds(split)
            sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
            # A text without words is split into one empty word.
            n_words = np.diff(bounds) - np.bincount(
                np.searchsorted(bounds, np.flatnonzero(sizes == 0), side="right") - 1, minlength=len(texts)
            )
            word_chars = np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[bounds])
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            repeated = repeated_words(codes, bounds)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            ratios, bad, normal = zip(
                *(compresses_normally(raw, compressor) for raw in texts.cast(pa.binary()).to_pylist())
            )
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(word_chars, pa.int64()),
                    pc.count_substring_regex(texts, pattern="[#*$%&|<>]").cast(pa.int64()),
                    pa.array(duplicate_lines(texts), pa.int64()),
                    pa.array(repeated, pa.int64()),
                    pa.array(failed),
                    pa.array(~failed & np.array(normal)),
                    pa.array(ratios, pa.float64()),
                    pa.array(bad, pa.float64()),
                ],
                names=schema.names,
            )

    rows = documents.select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType(
        [rows.schema["doc_id"]]
        + [T.StructField(name, T.LongType()) for name in counts]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
        + [T.StructField(name, T.DoubleType()) for name in ("ratio", "bad_chunks")]
    )
    return rows.mapInArrow(judge, schema)
