"""Rosters from made-up directory crawls, the gate, and incremental upkeep."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from chatstats.operators import roster
from chatstats.sources.tables import DIRECTORY_PAGES
from chatstats.streaming import roster_service

T = [dt.datetime(2026, 11, 2, h) for h in range(5)]


def _page(names, cursor="next"):
    body = {"data": [{"user_name": n} for n in names]}
    if cursor:
        body["pagination"] = {"cursor": cursor}
    return json.dumps(body)


def _golden_pages(spark):
    # Made-up crawls: t0 two pages, t1 two pages, t2 fails on its second page,
    # t3 one last page without cursor, t4 a valid but empty listing.
    rows = [
        (T[0], 0, 200, _page(["Foo Bar", "Alpha"])),
        (T[0], 1, 200, _page(["foobar", "Beta", "Gamma"], None)),
        (T[1], 0, 200, _page(["Alpha", "Gamma"])),
        (T[1], 1, 200, _page(["Beta"], None)),
        (T[2], 0, 200, _page(["Delta"])),
        (T[2], 1, 500, '{"error": "x"}'),
        (T[3], 0, 200, _page(["Foo Bar", "Alpha"], None)),
        (T[4], 0, 200, '{"data": [], "pagination": {}}'),
    ]
    return spark.createDataFrame(rows, DIRECTORY_PAGES)


def _status_table(df):
    got: dict[dt.datetime, dict[str, set]] = {}
    for r in df.collect():
        got.setdefault(r.snapshot_ts, {}).setdefault(r.status, set()).add(r.channel)
    return got


def test_golden_roster_statuses(spark):
    pages = _golden_pages(spark)
    rosters = roster.top_channels(pages, 3)
    statuses = roster.roster_statuses(rosters, roster.kept_snapshots(pages))
    assert _status_table(statuses) == {
        T[0]: {"started": {"foobar", "alpha", "beta"}},
        T[1]: {"started": {"gamma"}, "kept": {"alpha", "beta"}, "stopped": {"foobar"}},
        T[3]: {"started": {"foobar"}, "kept": {"alpha"}, "stopped": {"beta", "gamma"}},
        T[4]: {"stopped": {"foobar", "alpha"}},
    }
    assert [r.channel for r in rosters.where(F.col("snapshot_ts") == T[0]).orderBy("rank").collect()] == [
        "foobar",
        "alpha",
        "beta",
    ]


def test_failed_snapshot_is_reported(spark):
    rows = roster.failed_snapshots(_golden_pages(spark)).collect()
    assert [(r.snapshot_ts, r.pages, r.failed) for r in rows] == [(T[2], 2, 1)]


def test_entries_of_a_wrong_type_keep_the_page(spark):
    body = '{"data": [{"user_name": "One", "viewer_count": 3}, 7, null, {"user_name": "Two", "viewer_count": "x"}]}'
    pages = spark.createDataFrame([(T[0], 0, 200, body)], DIRECTORY_PAGES)
    found = roster.directory_entries(pages).select("pos", "user_name", "viewer_count").collect()
    assert sorted(map(tuple, found)) == [(0, "One", 3), (3, "Two", None)]
    assert roster.failed_snapshots(pages).count() == 0


def test_gate_admits_only_while_on_roster(spark):
    pages = _golden_pages(spark)
    statuses = roster.roster_statuses(roster.top_channels(pages, 3), roster.kept_snapshots(pages))
    intervals = roster.roster_intervals(statuses)
    # Made-up message times for one channel, every 30 minutes from before t0.
    times = [T[0] - dt.timedelta(minutes=30) + dt.timedelta(minutes=30 * i) for i in range(12)]
    msgs = spark.createDataFrame([("foobar", t) for t in times], "channel string, ts timestamp")
    admitted = sorted(r.ts for r in roster.admit(msgs, intervals).collect())
    want = [t for t in times if T[0] <= t < T[1] or T[3] <= t < T[4]]
    assert admitted == want


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_gate_matches_brute_force(spark, monkeypatch, broadcast_limit):
    """Open, closed, sub-hour and hour-aligned stints against a direct check."""
    monkeypatch.setattr(roster, "BROADCAST_MAX_STINTS", broadcast_limit)
    base = dt.datetime(2026, 11, 2, 10, 0)
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    stints = [
        ("a", base, base + 2 * h),  # ends on an hour boundary
        ("a", base + 2 * h + 10 * m, base + 2 * h + 20 * m),  # inside one hour
        ("a", base + 5 * h + 30 * m, None),  # still on the roster
        ("b", base + 30 * m, base + 30 * m),  # empty stint
        ("b", base + 3 * h, base + 4 * h + 1 * m),
        ("c", base + 1 * h, None),
    ]
    intervals = spark.createDataFrame(stints, "channel string, valid_from timestamp, valid_to timestamp")
    # Made-up message times every 7 minutes, from before the first stint to
    # well after the last roster change, for channels on and off the roster.
    times = [base - h + 7 * m * i for i in range(150)]
    msgs = [(ch, t) for ch in ("a", "b", "c", "d", None) for t in times]
    df = spark.createDataFrame(msgs, "channel string, ts timestamp")
    got = sorted((r.channel, r.ts) for r in roster.admit(df, intervals).collect())
    want = sorted(
        (ch, t)
        for ch, t in msgs
        if any(ch == c and f <= t and (e is None or t < e) for c, f, e in stints)
    )
    assert got == want
    marked = [(r.channel, r.ts, r.on_roster) for r in roster.mark_admitted(df, intervals).collect()]
    assert len(marked) == len(msgs)
    assert sorted((ch, t) for ch, t, on in marked if on) == want


def test_intervals_and_open_stints(spark):
    pages = _golden_pages(spark)
    statuses = roster.roster_statuses(roster.top_channels(pages, 3), roster.kept_snapshots(pages))
    got = sorted((r.channel, r.valid_from, r.valid_to) for r in roster.roster_intervals(statuses).collect())
    assert got == [
        ("alpha", T[0], T[4]),
        ("beta", T[0], T[3]),
        ("foobar", T[0], T[1]),
        ("foobar", T[3], T[4]),
        ("gamma", T[1], T[3]),
    ]


def test_incremental_equals_rebuild(spark, sf001, tmp_path):
    from chatstats.sources import tables

    pages = tables.directory_pages(spark, sf001)
    full = str(tmp_path / "full")
    roster_service.refresh_roster(spark, pages, full)
    step = str(tmp_path / "steps")
    days = sorted({r.d for r in pages.select(F.to_date("snapshot_ts").alias("d")).distinct().collect()})
    for day in days:
        part = pages.where(F.to_date("snapshot_ts") <= F.lit(day))
        roster_service.refresh_roster(spark, part, step)
    roster_service.refresh_roster(spark, pages, step)  # a rerun adds nothing
    for table in ("rosters", "statuses", "snapshots"):
        a = roster_service.read_store(spark, full, table)
        b = roster_service.read_store(spark, step, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_late_and_interrupted_increments_equal_a_rebuild(spark, tmp_path):
    pages = _golden_pages(spark)
    full, late = str(tmp_path / "full"), str(tmp_path / "late")
    roster_service.refresh_roster(spark, pages, full)
    roster_service.refresh_roster(spark, pages.where(F.col("snapshot_ts") != F.lit(T[1])), late)
    roster_service.refresh_roster(spark, pages.where(F.col("snapshot_ts") == F.lit(T[1])), late)
    # Rosters of an increment that died before it stored its snapshot times.
    half = roster_service.read_store(spark, full, "rosters").where(F.col("snapshot_ts") == F.lit(T[0]))
    half.withColumn("increment", F.lit(5)).write.mode("append").partitionBy("increment").parquet(f"{late}/rosters")
    for table in ("rosters", "statuses", "snapshots"):
        a = roster_service.read_store(spark, full, table)
        b = roster_service.read_store(spark, late, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_empty_and_failed_crawls_give_empty_tables(spark, tmp_path):
    pages = _golden_pages(spark)
    # The third made-up crawl fails, the fifth is a valid empty listing.
    for number, snapshots in ((2, 0), (4, 1)):
        root = str(tmp_path / str(number))
        roster_service.refresh_roster(spark, pages.where(F.col("snapshot_ts") == F.lit(T[number])), root)
        found = [roster_service.read_store(spark, root, t).count() for t in ("rosters", "statuses", "snapshots")]
        assert found == [0, 0, snapshots]


def test_roster_stream_one_file_per_crawl(spark, sf001, tmp_path):
    from chatstats.sources import tables

    pages = tables.directory_pages(spark, sf001)
    incoming = tmp_path / "incoming"
    snaps = sorted(r.snapshot_ts for r in pages.select("snapshot_ts").distinct().collect())
    for i, ts in enumerate(snaps):
        pages.where(F.col("snapshot_ts") == F.lit(ts)).coalesce(1).write.parquet(str(incoming / f"crawl{i:04d}"))
    root, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    q = roster_service.start_roster_stream(spark, str(incoming / "*"), root, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    rebuilt = str(tmp_path / "rebuilt")
    roster_service.refresh_roster(spark, pages, rebuilt)
    a = roster_service.read_store(spark, root, "statuses")
    b = roster_service.read_store(spark, rebuilt, "statuses")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert os.path.isdir(ckpt)


@pytest.mark.parametrize("n", [1, 10])
def test_roster_never_exceeds_n(spark, sf001, n):
    from chatstats.sources import tables

    rosters = roster.top_channels(tables.directory_pages(spark, sf001), n)
    biggest = rosters.groupBy("snapshot_ts").count().agg(F.max("count")).first()[0]
    assert biggest <= n
