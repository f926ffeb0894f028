"""Services on several streams or with state of their own: any batching, restarts and late input give the same result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chatstats.operators import catalog
from chatstats.plans import streams
from chatstats.sources import tables
from chatstats.streaming.offset_ranges import OffsetAudit
from chatstats.streaming.roster_follower import LiveForwarding, SilenceAlerts
from chatstats.streaming.trends import TrendingEmotes
from tests.helpers import assert_same_rows

PARTS = 4


def append(df, folder: str) -> None:
    df.coalesce(1).write.mode("append").parquet(folder)


def time_cuts(df, column: str) -> list:
    """Times that cut the table into parts of about equal size."""
    micros = df.select(F.unix_micros(column).alias("t")).approxQuantile("t", [n / PARTS for n in range(1, PARTS)], 0.01)
    return [-(2**62), *map(int, micros), 2**62]


@pytest.mark.parametrize("service_class", [LiveForwarding, SilenceAlerts])
def test_following_crawls_in_parts(spark, sf0001, tmp_path, service_class):
    lines, pages = tables.feed_lines(spark, sf0001), tables.directory_pages(spark, sf0001)
    folders = [str(tmp_path / name) for name in ("lines", "pages")]
    root = str(tmp_path / "service")
    cuts = time_cuts(pages, "snapshot_ts")
    # Pages of one crawl come apart: the first page a part earlier than the rest.
    at_page = F.unix_micros("snapshot_ts") + F.when(F.col("page_no") > 0, 1).otherwise(0)
    at_line = F.unix_micros("received_ts")
    if service_class is LiveForwarding:  # here lines may come long before or after their crawl
        at_line = F.element_at(F.array(*[F.lit(cut) for cut in cuts[:-1]]), (F.col("line_id") % PARTS + 1).cast("int")) + 1
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        append(lines.where((at_line > low) & (at_line <= high)), folders[0])
        append(pages.where((at_page > low) & (at_page <= high)), folders[1])
        service = service_class(spark, root)  # a restart for every part
        inputs = [spark.readStream.schema(t.schema).parquet(f) for t, f in zip((lines, pages), folders)]
        service.start(*inputs, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        if part == 1:  # a batch that ran to its end, but is run again
            service.process_batch(spark.createDataFrame([], inputs_schema(lines, pages)), part + 1)
    service.finish()
    service.finish()
    if service_class is SilenceAlerts:
        assert_same_rows(service.alerts(), sf0001, streams.SILENCE_ALERTS_SQL)
        return
    assert_same_rows(service.forwarded(), sf0001, streams.LIVE_FORWARDED_SQL)
    published = spark.read.parquet(os.path.join(root, "topic", "*")).where("key IS NULL").select(F.col("value").cast("string"))
    forwarded = service.forwarded().select("line")
    assert published.exceptAll(forwarded).count() == forwarded.exceptAll(published).count() == 0


def inputs_schema(lines, pages):
    from chatstats.streaming.roster_follower import lines_and_pages

    return lines_and_pages(lines, pages).schema


def test_offsets_and_trends_in_parts(spark, sf0001, tmp_path):
    records = tables.topic_records(spark, sf0001)
    dictionary = catalog.load_dictionary(tables.catalog_responses(spark, sf0001))
    folder = str(tmp_path / "records")
    # Records come in no order, and a quarter of them a second time in another batch.
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    for number in range(3):
        append(records.where((part == number) | ((part == 0) & (F.col("offset") % 4 == number))), folder)
        stream = spark.readStream.schema(tables.TOPIC_RECORDS).parquet(folder)
        audit = OffsetAudit(spark, str(tmp_path / "ranges"))
        audit.start(stream, str(tmp_path / "c1"), available_now=True).awaitTermination()
        trends = TrendingEmotes(spark, dictionary, str(tmp_path / "trends"))
        trends.start(stream, str(tmp_path / "c2"), available_now=True).awaitTermination()
    assert_same_rows(trends.trends().select("emote", *[F.round(c, 6).alias(c) for c in ("recent", "usual", "trend")]), sf0001,
                     f"SELECT emote, round(recent, 6) AS recent, round(usual, 6) AS usual, round(trend, 6) AS trend FROM ({streams.EMOTE_TRENDS_SQL})")
    ranges = streams.OFFSET_RANGES_SQL
    assert_same_rows(audit.ranges().drop("repeats"), sf0001, f'SELECT * EXCLUDE (repeats) FROM ({ranges})')
    read = spark.read.parquet(folder).count()
    assert audit.ranges().agg(F.sum(F.expr("last_offset - first_offset + 1 + repeats"))).first()[0] == read


def test_ranges_show_gaps_and_repeats(spark, tmp_path):
    audit = OffsetAudit(spark, str(tmp_path))

    def read(batch_id: int, *offsets: int) -> set[tuple]:
        rows = [("t", 0, offset) for offset in offsets]
        audit.process_batch(spark.createDataFrame(rows, "topic string, partition int, offset long"), batch_id)
        return {tuple(row)[2:] for row in audit.ranges().collect()}

    assert read(0, 1, 2, 3, 7, 7, 100_000, 99_999) == {(1, 3, 0), (7, 7, 1), (99_999, 100_000, 0)}
    want = {(1, 7, 3), (99_999, 100_000, 0)}
    assert read(1, 3, 4, 5, 6, 2) == want
    assert read(1, 3, 4, 5, 6, 2) == want  # the same batch again
    assert read(2, -1) == want | {(-1, -1, 0)}
