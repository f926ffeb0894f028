"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch in which every word equals the word one period earlier. It
counts from ``MIN_WORDS`` words and ``MIN_PERIODS`` periods on. Short periods
are found by comparing the words with themselves at every lag. Longer ones are
found by scale: within a run, the smallest hash of each window of word groups
comes back one period later. Two successive places of an equal window minimum
thus give a period and a place, from where the run is followed to both ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatstats.llm.texts import raw_texts, text_slices

MIN_WORDS = 6
MIN_PERIODS = 4
LAGS = 32  # periods below this are searched for lag by lag

BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd numbers with mixed bits


def group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words that begin at each place."""
    values = (words.astype(np.uint64) + np.uint64(1)) * MIX
    values = (values ^ values >> np.uint64(32)) * MIX
    weights = np.multiply.accumulate(np.full(len(words), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * weights)])
    return (sums[size:] - sums[:-size]) * weights[::-1][: len(sums) - size]


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` successive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = best(values[:-step], values[step:])
        covered += step
    return values


def repeated_minima(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Place and lag of successive equal window minima, for lags ``low`` to ``high``.

    Groups of twice the period differ within one period of a run, so an equal
    group comes exactly one period later. A run of four periods has room for
    two windows of this width at that distance.
    """
    size, width = 2 * high, 3 * low - 2 * high + 1
    hashes = group_hashes(words, size)
    if len(hashes) <= width:
        return
    minima = sliding(hashes, width, np.minimum)
    # A place holds a window's minimum if the largest minimum of all windows over it is its own hash.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, minima, edge]), width, np.maximum) == hashes)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    lags = np.diff(chosen)
    found = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (lags >= low) & (lags <= high)
    yield from sorted(zip(lags[found].tolist(), chosen[:-1][found].tolist()))


def equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start."""
    done, step, size = 0, 64, min(len(a), len(b))
    while done < size:
        differ = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return size


def find_runs(texts: list[np.ndarray]) -> dict[int, list[tuple[int, int, int]]]:
    """Start, length and period of all runs by text number, for texts of numbered words.

    Runs are in the order of start and period. The period is the smallest one,
    and no neighbouring word extends a run with it.
    """
    found: dict[tuple[int, int], int] = {}
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    # A number of its own after each text keeps runs within texts.
    last = max((int(text.max()) for text in texts if len(text)), default=0)
    words = np.concatenate([part for at, text in enumerate(texts, last + 1) for part in (text, [at])] or [[]]).astype(np.int32)

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for lag in range(1, min(LAGS, len(words))):
        equal = np.flatnonzero(words[lag:] == words[:-lag])
        needed = max(MIN_WORDS - lag, (MIN_PERIODS - 1) * lag)
        # Places from where on at least as many successive words are equal as a run needs.
        inside = equal[: max(len(equal) - needed + 1, 0)]
        inside = inside[equal[needed - 1 :] - inside == needed - 1]
        breaks = np.flatnonzero(np.diff(inside) > 1) + 1
        for stretch in np.split(inside, breaks) if len(inside) else []:
            keep(int(stretch[0]), int(stretch[-1]) + needed + lag, lag)

    low = LAGS
    while (lengths >= MIN_PERIODS * low).any():
        high = low + low // 4
        places = np.flatnonzero(np.repeat(lengths >= MIN_PERIODS * low, lengths + 1))
        part = words[places]
        followed = (0, 0)  # lag and end of the stretch followed last
        for lag, at in repeated_minima(part, low, high):
            if followed[0] != lag or at >= followed[1]:
                start = at - equal_length(part[:at][::-1], part[: at + lag][::-1])
                end = at + equal_length(part[at:], part[at + lag :])
                followed = (lag, end)
                keep(int(places[start]), int(places[end - 1]) + 1 + lag, lag)
        low = high + 1

    runs = defaultdict(list)
    for (start, end), period in found.items():
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), end - start, period))
    return {text: sorted(these, key=lambda run: (run[0], run[2])) for text, these in runs.items()}


def without_repeats(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> list[bytes]:
    """The words, but of each run only the first period."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[at] for at in np.flatnonzero(~dropped).tolist()]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text without repeats: ``doc_id``, ``n_words``, ``runs``, ``text``.

    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and
    ``period`` in words. ``text`` keeps the first period of each run; its words
    are joined by single spaces. A null text has no words, like an empty one;
    repeated rows come back each. Words are divided by ASCII white space.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            numbers: dict[bytes, int] = {}
            texts = [text.split() for text in raw_texts(batch)]
            numbered = [
                np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
                for words in texts
            ]
            found = find_runs(numbered)
            columns = [
                batch.column("doc_id"),
                pa.array([len(words) for words in texts], pa.int64()),
                pa.array(
                    [[dict(zip(("start", "length", "period"), run)) for run in found.get(at, [])] for at in range(len(texts))],
                    run_type,
                ),
                pa.array(
                    [b" ".join(without_repeats(words, found[at]) if at in found else words) for at, words in enumerate(texts)],
                    pa.binary(),
                ).cast(pa.string()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "text"])

    rows = documents.select("doc_id", "text")
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    return rows.mapInArrow(
        collapse,
        T.StructType(
            [
                rows.schema["doc_id"],
                T.StructField("n_words", T.LongType()),
                T.StructField("runs", T.ArrayType(run)),
                T.StructField("text", T.StringType()),
            ]
        ),
    )
