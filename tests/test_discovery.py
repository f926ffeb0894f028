"""Jobs that search chat, against plain versions that try everything."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from chatstats.operators import communities
from chatstats.operators.catalog import Dictionary
from chatstats.operators.change_points import best_cuts
from chatstats.operators.phrases import frequent_phrases
from tests.helpers import topic_frame


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def score(held: np.ndarray, total: np.ndarray, cuts: tuple[int, ...]) -> float:
    places = [0, *cuts, len(held)]
    spans = [(held[a:b].sum(), total[a:b].sum()) for a, b in zip(places, places[1:])]
    return sum(e * math.log(e / m) for e, m in spans if e) - len(cuts) * math.log(len(held))


def test_cuts_are_the_best_of_all():
    source = random.Random(4)
    cut = 0
    for _ in range(150):
        size = source.randrange(1, 10)
        total = np.array([source.randrange(1, 60) for _ in range(size)])
        rates = [source.choice([0, 0.1, 0.9]) for _ in range(3)]
        held = np.array([int(n * rates[3 * at // size]) for at, n in enumerate(total)])
        every = [cuts for n in range(size) for cuts in combinations(range(1, size), n)]
        best = max(score(held, total, cuts) for cuts in every)
        first = next(cuts for cuts in every if score(held, total, cuts) > best - 1e-9)
        assert best_cuts(held, total) == list(first)
        cut += len(first)
    assert cut > 50


def test_planted_shifts_are_found(spark):
    """Made-up hours: one emote doubles at hour 300, another only follows the time of day."""
    from chatstats.operators.change_points import change_points

    hours = [(at, 1000 + 800 * (at % 24 > 12)) for at in range(600)]
    rows = [("Up", at, n // (20 if at < 300 else 10)) for at, n in hours] + [("Steady", at, n // 20) for at, n in hours]
    as_time = "timestamp_seconds(at * 3600) AS hour"
    found = change_points(
        spark.createDataFrame(hours, "at long, messages long").selectExpr(as_time, "messages"),
        spark.createDataFrame(rows, "emote string, at long, held long").selectExpr("emote", as_time, "held"),
    ).selectExpr("emote", "unix_seconds(change_ts) DIV 3600", "round(share_before, 3)", "round(share_after, 3)")
    assert [tuple(row) for row in found.collect()] == [("Up", 300, 0.05, 0.1)]


def test_only_the_nearest_vectors_leave_a_part(monkeypatch):
    monkeypatch.setattr(communities, "TILE", 8)
    source = random.Random(7)
    vectors = [{f"e{source.randrange(20)}": source.randrange(1, 4) for _ in range(source.randrange(1, 5))} for _ in range(50)]
    squares = [float(sum(n * n for n in vector.values())) for vector in vectors]
    entries = [
        {"number": number, "square": squares[number], "emote": emote, "count": count}
        for number, vector in enumerate(vectors)
        for emote, count in vector.items()
    ]
    found = communities.nearest_in_part(pa.Table.from_pylist(entries), pa.Table.from_pylist(entries), 3).to_pylist()
    expected = []
    for a, vector in enumerate(vectors):
        dots = [sum(n * other.get(emote, 0) for emote, n in vector.items()) for other in vectors]
        cosines = [math.floor(dot / math.sqrt(squares[a] * squares[b]) * 1e6 + 0.5 + 1e-9) for b, dot in enumerate(dots)]
        best = sorted((-cosine, b) for b, cosine in enumerate(cosines) if cosine)[:3]
        expected += [(a, b, -cosine) for cosine, b in best]
    assert sorted((row["number"], row["other"], row["cosine"]) for row in found) == sorted(expected)


def test_phrases_of_any_length_in_made_up_chat(spark):
    source = random.Random(5)
    song = "la Up di la Up da dum di".split()
    texts = [source.choices(["la", "Up", "di"], k=source.randrange(4)) + song[source.randrange(3) :] for _ in range(40)] + [["Up"], []]
    records = topic_frame(spark, [":who PRIVMSG #room :" + "  ".join(words) for words in texts])
    held = Counter(
        phrase
        for words in texts
        for phrase in {tuple(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)}
        if "Up" in phrase
    )
    expected = {(" ".join(phrase), len(phrase), n) for phrase, n in held.items() if n >= 9}
    codes = spark.createDataFrame([("Up",)], "emote string")
    found = [tuple(row) for row in frequent_phrases(records.union(records), Dictionary(codes, 1), one_in=5).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert max(size for _, size, _ in expected) > 4
