"""Properties the jobs must keep, checked against plain Python on small inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatstats.operators import approx, catalog, counts, history, sequence
from chatstats.plans import counting, records
from chatstats.sources import tables
from tests.helpers import catalog_frame


def test_totals_equal_summed_channel_counts(spark, sf001):
    per_channel = counting.emote_count_batch(spark, sf001)
    summed = per_channel.groupBy("window_start", "emote").agg(F.sum("count").alias("count"))
    totals = counting.emote_total_batch(spark, sf001)
    assert summed.exceptAll(totals).count() == 0 and totals.exceptAll(summed).count() == 0


def test_repeated_catalog_codes_change_nothing(spark, sf0001):
    records_df = tables.topic_records(spark, sf0001)
    base = catalog.global_dictionary(tables.catalog_responses(spark, sf0001))
    codes = [r.emote for r in base.collect()]
    doubled = [{"code": c} for c in codes + codes]
    import json

    body = json.dumps({"emoticon_sets": {"0": doubled}})
    d1 = catalog.load_dictionary(tables.catalog_responses(spark, sf0001))
    d2 = catalog.load_dictionary(catalog_frame(spark, [body]))
    a = counts.hourly_channel_counts(counts.emote_occurrences(records_df, d1))
    b = counts.hourly_channel_counts(counts.emote_occurrences(records_df, d2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stamped_ids_are_stable_and_distinct(spark, sf0001):
    first = counting.stamp_rows(spark, sf0001)
    second = counting.stamp_rows(spark, sf0001)
    assert first.select("id").distinct().count() == first.count()
    assert first.exceptAll(second).count() == 0


def test_scans_match_plain_windows(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), rnd.randint(0, 5000), rnd.choice([None, rnd.randint(0, 100)])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, v long").dropDuplicates(["k", "o"])
    bucket = F.floor(F.col("o") / 97)
    got = sequence.max_before(df, ["k"], ["o"], "v", bucket, "m").select("k", "o", "m")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "o", F.max("v").over(w).alias("m"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got_after = sequence.min_after(df, ["k"], ["o"], "v", bucket, "m", inclusive=True).select("k", "o", "m")
    w2 = Window.partitionBy("k").orderBy("o").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    want_after = df.select("k", "o", F.min("v").over(w2).alias("m"))
    assert got_after.exceptAll(want_after).count() == 0


def test_late_records_match_brute_force(spark, sf0001):
    rows = (
        tables.topic_records(spark, sf0001)
        .select("topic", "partition", "offset", "timestamp")
        .distinct()
        .collect()
    )
    want = set()
    for r in rows:
        earlier = [x.timestamp for x in rows if (x.topic, x.partition) == (r.topic, r.partition) and x.offset < r.offset]
        if earlier and max(earlier) - r.timestamp > dt.timedelta(minutes=10):
            want.add((r.topic, r.partition, r.offset))
    got = {(r.topic, r.partition, r.offset) for r in records.late_record_report(spark, sf0001).collect()}
    assert got == want


def test_misra_gries_bounds(spark, sf001):
    occ = counting.occurrences(spark, sf001)
    exact = {r.emote: r["count"] for r in counts.emote_totals(occ).collect()}
    n = sum(exact.values())
    k = 8  # few counters, so the summary really prunes
    summary = {r.emote: r["count"] for r in approx.misra_gries(occ.repartition(4), k).collect()}
    for emote, est in summary.items():
        assert 0 <= exact[emote] - est <= n / (k + 1)
    top = approx.frequent_emotes(occ, top=10).collect()
    tenth = sorted(exact.values(), reverse=True)[9]
    returned = {r.emote for r in top}
    for r in top:
        assert abs(exact[r.emote] - r["count"]) <= 0.001 * n
    for emote, c in exact.items():
        if c > tenth + 0.002 * n:
            assert emote in returned


def test_retried_rows_are_removed(spark):
    t0 = dt.datetime(2026, 10, 26, 0, 0, 0)
    # Made-up stored rows: a batch retried 2 s later, and genuine rows 10 s apart.
    rows = [
        ("a", "Kappa", "chan", 3, t0),
        ("b", "Kappa", "chan", 3, t0 + dt.timedelta(seconds=2)),
        ("c", "Kappa", "chan", 3, t0 + dt.timedelta(seconds=10)),
        ("d", "LUL", "chan", 3, t0 + dt.timedelta(seconds=1)),
        ("e", "Kappa", "chan", 4, t0 + dt.timedelta(seconds=11)),
    ]
    df = spark.createDataFrame(rows, tables.CHANNEL_EMOTE_HISTORY)
    kept = {r.id for r in history.drop_retried(df, ["emote", "channel"]).collect()}
    assert kept == {"a", "c", "d", "e"}


def test_session_totals_match_brute_force(spark):
    """Long sessions over many buckets, gaps equal to the limit, ties and several keys."""
    rnd = random.Random(11)
    base = dt.datetime(2026, 11, 2)
    rows = []
    for key in ["hot", "quiet", "tied"]:
        t = base
        for i in range(400):
            steps = [0, 0, 300, 301] if key == "tied" else [0, 30, 60, 299, 300, 301, 900, 7200]
            t = t + dt.timedelta(seconds=rnd.choice(steps))
            rows.append((key, t, i, rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq int, v int")
    got = sequence.session_totals(
        df, ["k"], ["ts", "seq"], "ts", 300 * 1_000_000, sequence.minute_bucket("ts", 15), sums=["v"]
    )
    got = sorted((r.k, r.session_start, r.session_last, r.rows, r.v) for r in got.collect())
    want = []
    for key in ["hot", "quiet", "tied"]:
        cur = None
        for k, ts, seq, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if cur is None or (ts - cur[2]).total_seconds() > 300:
                if cur:
                    want.append(tuple(cur))
                cur = [k, ts, ts, 0, 0]
            cur[2], cur[3], cur[4] = ts, cur[3] + 1, cur[4] + v
        want.append(tuple(cur))
    assert got == sorted(want)


def test_task_summaries_hold_at_most_k_counters(spark, sf001):
    occ = counting.occurrences(spark, sf001).repartition(6)
    k = 5
    sizes = approx.task_summaries(occ, k).groupBy("_task").count().collect()
    assert sizes and all(r["count"] <= k for r in sizes)


def test_resent_records_match_brute_force(spark):
    """Copies of a position, one line repeated across hours, ties, and unique lines."""
    from chatstats.sources.tables import TOPIC_RECORDS

    rnd = random.Random(5)
    base = dt.datetime(2026, 11, 2, 23, 0)
    # Made-up chat values: a few repeated lines and many unique ones.
    values = [b"hot line"] * 5 + [b"x%d" % i for i in range(40)]
    rows, seen = [], []
    offset = 0
    for _ in range(600):
        ts = base + dt.timedelta(seconds=rnd.choice([0, 3, 9, 10, 11, 40]) * rnd.randint(0, 300))
        row = (None, rnd.choice(values), "t", rnd.randint(0, 2), offset, ts, 0)
        offset += 1
        rows.append(row)
        seen.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # the same position read twice
    df = spark.createDataFrame(rows, TOPIC_RECORDS)
    got = {(r.partition, r.offset): r.gap_us for r in records.resent_records(df).collect()}
    want = {}
    for r in seen:
        earlier = [x[5] for x in seen if x[1] == r[1] and (x[5], x[3], x[4]) < (r[5], r[3], r[4])]
        if earlier:
            gap = int((r[5] - max(earlier)).total_seconds() * 1_000_000)
            if gap <= 10_000_000:
                want[(r[3], r[4])] = gap
    assert got == want


def test_random_ids_are_unique_and_uuid_shaped(spark, sf0001):
    import re

    occ = counting.occurrences(spark, sf0001)
    rows = counts.stamp_channel_rows(counts.hourly_channel_counts(occ), random_ids=True).collect()
    ids = [r.id for r in rows]
    assert rows and len(set(ids)) == len(ids)
    shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    assert all(shape.match(i) for i in ids)
    totals = counts.stamp_total_rows(counts.hourly_totals(occ), random_ids=True).collect()
    assert len({r.id for r in totals}) == len(totals)


def test_retried_rows_across_an_hour_boundary(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 10, 26, 0, 59, 50)
    # Made-up stored rows around an hour boundary, for two keys and counts.
    rows = []
    for i in range(300):
        ts = t0 + dt.timedelta(milliseconds=rnd.randint(0, 30_000))
        rows.append((f"id{i:03d}", rnd.choice(["Kappa", "LUL"]), "chan", rnd.choice([1, 2]), ts))
    df = spark.createDataFrame(rows, tables.CHANNEL_EMOTE_HISTORY)
    kept = {r.id for r in history.drop_retried(df, ["emote", "channel"]).collect()}
    want = set()
    for r in rows:
        earlier = [x[4] for x in rows if x[1:4] == r[1:4] and (x[4], x[0]) < (r[4], r[0])]
        if not earlier or (r[4] - max(earlier)).total_seconds() > 5:
            want.add(r[0])
    assert kept == want
