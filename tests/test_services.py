"""The services that keep growing tables: restarts, replays and reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chatstats.operators import catalog
from chatstats.plans import captured_feeds, roster_jobs
from chatstats.sinks.tables import CHANNEL_COUNTS_TABLE, TOTAL_COUNTS_TABLE
from chatstats.sources import tables
from chatstats.sources.topic import read_topic_stream
from chatstats.streaming import count_store, counting_service, forwarding
from tests.helpers import catalog_frame, topic_frame

CATALOG = '{"emoticon_sets": {"0": [{"code": "Kappa"}, {"code": "LUL"}]}}'


def chat_line(text: str) -> str:
    return f":made-up!up@up PRIVMSG #room :{text}"


def test_count_store_adds_a_row_per_batch_and_none_on_replay(spark, tmp_path):
    incoming, root = str(tmp_path / "in"), str(tmp_path / "store")
    store = count_store.CountStore(catalog.load_dictionary(catalog_frame(spark, [CATALOG])), root)
    earlier = spark.createDataFrame([("a-1", "Kappa", "room", 5, None)], "id string, emote string, channel string, count int, timestamp timestamp")
    for _ in range(2):
        store.add_earlier_rows(CHANNEL_COUNTS_TABLE, earlier)

    def run(lines: list[str]) -> None:
        topic_frame(spark, lines).coalesce(1).write.mode("append").parquet(incoming)
        store.start(read_topic_stream(spark, incoming), str(tmp_path / "ckpt"), available_now=True).awaitTermination()

    first = [chat_line("Kappa Kappa"), chat_line("LUL")]
    run(first)
    run([*first, chat_line("Kappa")])  # the first two positions arrive again
    store.process_batch(spark.createDataFrame([("room", "Kappa")], "channel string, emote string"), 1)  # a replay

    def counts_of(table: str) -> list[tuple]:
        rows = count_store.stored_rows(spark, root, table).select("id", "emote", "count").collect()
        assert len({row["id"] for row in rows}) == len(rows)
        return sorted((row["emote"], row["count"]) for row in rows)

    assert counts_of(CHANNEL_COUNTS_TABLE) == [("Kappa", 1), ("Kappa", 2), ("Kappa", 5), ("LUL", 1)]
    assert counts_of(TOTAL_COUNTS_TABLE) == [("Kappa", 1), ("Kappa", 2), ("LUL", 1)]


def test_compacting_any_number_of_times_keeps_counts(spark, tmp_path):
    root = str(tmp_path / "service")
    service = counting_service.CountingService(catalog.load_dictionary(catalog_frame(spark, [CATALOG])), root)
    batch = spark.sql("SELECT TIMESTAMP '2026-11-02 10:05:00' AS ts, 'room' AS channel, 'Kappa' AS emote FROM range(5)")

    def stored() -> list[tuple]:
        tables_read = counting_service.channel_counts(spark, root), counting_service.total_counts(spark, root)
        return [tuple(row) for table in tables_read for row in table.select("emote", "count").collect()]

    for batch_id in range(2):
        service.process_batch(batch, batch_id)
        for _ in range(3):
            counting_service.compact(spark, root)
            assert stored() == [("Kappa", 5 * batch_id + 5)] * 2


def test_forwarding_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    incoming, root = str(tmp_path / "in"), str(tmp_path / "out")
    stints = roster_jobs.stored_stints(spark, sf0001)
    halves = tables.feed_lines(spark, sf0001).withColumn("half", F.col("line_id") % 2)
    for half in (1, 0):
        halves.where(F.col("half") == half).drop("half").write.mode("append").parquet(incoming)
        lines = spark.readStream.schema(tables.FEED_LINES).parquet(incoming)
        forwarding.forward(roster_jobs.followed_chat(lines, stints), root)
    expected = roster_jobs.chat_forwarding(spark, sf0001)
    found = forwarding.forwarded_lines(spark, root)
    assert expected.count() > 0
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    published = spark.read.parquet(os.path.join(root, forwarding.TOPIC))
    assert published.where("key IS NOT NULL").count() == 0
    values, lines = published.select(F.col("value").cast("string")), expected.select("line")
    assert values.exceptAll(lines).count() == lines.exceptAll(values).count() == 0


def test_recounting_feeds_again_changes_nothing(spark, sf0001, tmp_path):
    runs = []
    for _ in range(2):
        captured_feeds.feed_recount(spark, sf0001, str(tmp_path))
        runs.append([
            sorted(map(tuple, spark.read.parquet(str(tmp_path / name)).collect()), key=repr)
            for name in (CHANNEL_COUNTS_TABLE, TOTAL_COUNTS_TABLE)
        ])
    assert runs[0] == runs[1] and all(runs[0])
