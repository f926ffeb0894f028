"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from chatstats.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = max(end, start + 1) if end == start else end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_text(source: random.Random) -> list[int]:
    """Random words with stretches that repeat, some of them inside others."""
    words = [source.randrange(50) for _ in range(source.randrange(40))]
    for _ in range(source.randrange(5)):
        alphabet = source.choice([1, 2, 3, 1000])
        root = [source.randrange(alphabet) for _ in range(source.randrange(1, 140))]
        if source.random() < 0.3:
            root = (root[:7] * 30)[: source.randrange(1, 120)] + [source.randrange(5)]
        words += (root * 7)[: int(len(root) * source.uniform(1, 7))]
        words += [source.randrange(1000) for _ in range(source.randrange(30))]
    return words


def test_runs_equal_those_of_a_full_search():
    source = random.Random(11)
    texts = [made_text(source) for _ in range(120)] + [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [1, 2] * 3]
    found = periodic_runs.find_runs([np.array(text, np.int64) for text in texts])
    assert [found.get(at, []) for at in range(len(texts))] == [all_runs(text) for text in texts]
    assert sum(period >= periodic_runs.LAGS for runs in found.values() for _, _, period in runs) > 25
    assert periodic_runs.find_runs([]) == {}


def test_collapsed_texts(spark):
    sentence = " ".join(f"w{n}" for n in range(40))
    rows = [
        (1, "so  ha ha\tha ha ha ha end"),
        (2, None),
        (3, ""),
        (3, ""),
        (None, "\u00a0one\x1c two"),
        (4, f"{sentence} " * 5 + "w0 last"),
        (5, "again " * 300_000),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    found = periodic_runs.collapse_runs(documents.repartition(2))
    expected = [
        (1, 8, [(1, 6, 1)], "so ha end"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (3, 0, [], ""),
        (None, 2, [], "\u00a0one\x1c two"),
        (4, 202, [(0, 201, 40)], f"{sentence} last"),
        (5, 300_000, [(0, 300_000, 1)], "again"),
    ]
    seen = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["text"]) for r in found.collect()]
    assert sorted(seen, key=repr) == sorted(expected, key=repr)
    assert periodic_runs.collapse_runs(documents.where("false")).count() == 0
