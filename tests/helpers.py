"""Helpers shared by the tests: DuckDB over the stored tables, row comparison,
and small made-up topic and catalog frames."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

STORED_TABLES = [
    "topic_records",
    "feed_lines",
    "catalog_responses",
    "directory_pages",
    "channel_emote_history",
    "emote_total_history",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("o", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, data_dir: str, sql: str):
    """The DataFrame and the DuckDB query return the same multiset of rows."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    left, right = normalized(spark_rows), normalized(duck)
    assert len(left) == len(right), (len(left), len(right))
    if left != right:
        missing = [r for r in right if r not in set(left)][:5]
        extra = [r for r in left if r not in set(right)][:5]
        raise AssertionError(f"rows differ; only in SQL: {missing}; only in Spark: {extra}")


def topic_frame(spark, lines, start_ts="2026-11-02 00:00:00", step_s=60, topic="t", partition=0):
    """Topic records holding ``lines`` at consecutive offsets, one a step apart."""
    import datetime as _dt

    from chatstats.sources.tables import TOPIC_RECORDS

    base = _dt.datetime.fromisoformat(start_ts)
    rows = [
        (None, None if line is None else line.encode("utf-8"), topic, partition, i,
         base + _dt.timedelta(seconds=i * step_s), 0)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def catalog_frame(spark, bodies, endpoint="emoticon_sets", status=200):
    """Catalog responses with the given bodies, fetched one minute apart."""
    import datetime as _dt

    from chatstats.sources.tables import CATALOG_RESPONSES

    base = _dt.datetime(2026, 11, 1)
    rows = [
        (i + 1, base + _dt.timedelta(minutes=i), endpoint, status, body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, CATALOG_RESPONSES)
