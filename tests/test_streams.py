"""Streaming jobs: stream equals batch, restart and replay add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chatstats.operators import catalog, counts
from chatstats.plans import records as records_jobs
from chatstats.plans import streams
from chatstats.sources import tables
from chatstats.sources.topic import read_topic_stream
from chatstats.streaming import counting_service, windows


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _topic_partitions(spark, data_dir):
    records = tables.topic_records(spark, data_dir)
    return sorted(r.partition for r in records.select("partition").distinct().collect())


def _split_topic(spark, data_dir, out, parts=None):
    """Write the stored topic as one file per topic partition, in partition order."""
    records = tables.topic_records(spark, data_dir)
    parts = _topic_partitions(spark, data_dir) if parts is None else parts
    for p in parts:
        records.where(F.col("partition") == p).coalesce(1).write.parquet(os.path.join(out, f"p{p:03d}"))
    return parts


def _split_topic_by_day(spark, data_dir, out):
    """Write the stored topic as one file per UTC day, so files arrive in time order."""
    records = tables.topic_records(spark, data_dir).withColumn("_d", F.to_date("timestamp"))
    days = sorted(r._d for r in records.select("_d").distinct().collect())
    for i, day in enumerate(days):
        records.where(F.col("_d") == F.lit(day)).drop("_d").coalesce(1).write.parquet(
            os.path.join(out, f"d{i:03d}")
        )


def _batch_rows(spark, data_dir):
    records = tables.topic_records(spark, data_dir)
    d = catalog.load_dictionary(tables.catalog_responses(spark, data_dir))
    occ = counts.emote_occurrences(records, d)
    per_channel = counts.stamp_channel_rows(counts.hourly_channel_counts(occ))
    totals = counts.stamp_total_rows(counts.hourly_totals(occ))
    return d, per_channel, totals


def test_restart_from_checkpoint_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    d, want_channel, want_total = _batch_rows(spark, sf001)
    parts = _topic_partitions(spark, sf001)
    incoming = tmp_path / "incoming"
    root, ckpt = str(tmp_path / "service"), str(tmp_path / "ckpt")
    service = counting_service.CountingService(d, root)

    def run_once():
        stream = read_topic_stream(spark, str(incoming / "*"), max_files_per_trigger=2)
        service.start(stream, ckpt, available_now=True).awaitTermination()

    half = len(parts) // 2
    _split_topic(spark, sf001, str(incoming), parts[:half])
    run_once()
    _split_topic(spark, sf001, str(incoming), parts[half:])
    # The first half arrives again (a segment read twice) under new file names.
    tables.topic_records(spark, sf001).where(F.col("partition").isin(parts[:half])).write.parquet(
        str(incoming / "reread")
    )
    run_once()
    run_once()  # nothing new: no batch, no change

    assert _same(counting_service.channel_counts(spark, root), want_channel)
    assert _same(counting_service.total_counts(spark, root), want_total)


def test_replayed_batch_leaves_tables_unchanged(spark, sf0001, tmp_path):
    d, want_channel, _ = _batch_rows(spark, sf0001)
    root = str(tmp_path / "service")
    service = counting_service.CountingService(d, root)
    occ = counts.emote_occurrences(tables.topic_records(spark, sf0001), d)
    service.process_batch(occ, 0)
    service.process_batch(occ, 0)  # the same batch again after a failure
    assert _same(counting_service.channel_counts(spark, root), want_channel)


def test_empty_dictionary_refuses_to_start(spark, tmp_path):
    import pytest

    empty = catalog.Dictionary(spark.createDataFrame([], "emote string"), 0)
    with pytest.raises(ValueError):
        counting_service.CountingService(empty, str(tmp_path))


def test_event_time_windows_include_late_records(spark, sf001, tmp_path):
    d = catalog.load_dictionary(tables.catalog_responses(spark, sf001))
    staged = str(tmp_path / "staged")
    _split_topic(spark, sf001, staged)
    stream = read_topic_stream(spark, os.path.join(staged, "*"), max_files_per_trigger=3)
    root, ckpt = str(tmp_path / "w"), str(tmp_path / "ckpt")
    windows.start_event_time_counts(stream, d, "15 minutes", root, ckpt, available_now=True).awaitTermination()
    occ = counts.emote_occurrences(tables.topic_records(spark, sf001), d)
    assert _same(windows.event_time_counts(spark, root), counts.windowed_counts(occ, "15 minutes"))


def test_watermark_emits_final_rows_only(spark, sf001, tmp_path):
    d = catalog.load_dictionary(tables.catalog_responses(spark, sf001))
    staged = str(tmp_path / "staged")
    _split_topic_by_day(spark, sf001, staged)
    stream = read_topic_stream(spark, os.path.join(staged, "*"), max_files_per_trigger=1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    windows.start_watermarked_counts(stream, d, "1 hour", "10 minutes", out, ckpt, available_now=True).awaitTermination()
    emitted = spark.read.parquet(out)
    occ = counts.emote_occurrences(tables.topic_records(spark, sf001), d)
    exact = counts.windowed_counts(occ, "1 hour").withColumnRenamed("count", "exact")
    joined = emitted.join(exact, ["window_start", "window_end", "channel", "emote"], "left")
    # Each window is emitted once, and never with more than the exact count:
    # only records later than the allowed delay can be missing.
    assert joined.where(F.col("exact").isNull() | (F.col("count") > F.col("exact"))).count() == 0
    assert emitted.groupBy("window_start", "channel", "emote").count().where("count > 1").count() == 0
    assert emitted.count() > 0.9 * exact.count()


def test_stream_without_dedupe_state_counts_a_copy_free_topic_exactly(spark, sf0001, tmp_path):
    """A topic whose offsets arrive once (as from the Kafka source) needs no dedupe state."""
    distinct_records = tables.topic_records(spark, sf0001).dropDuplicates(["topic", "partition", "offset"])
    d = catalog.load_dictionary(tables.catalog_responses(spark, sf0001))
    occ = counts.emote_occurrences(distinct_records, d)
    want = counts.stamp_channel_rows(counts.hourly_channel_counts(occ))
    incoming = tmp_path / "incoming"
    distinct_records.write.parquet(str(incoming / "all"))
    root = str(tmp_path / "service")
    service = counting_service.CountingService(d, root)
    stream = read_topic_stream(spark, str(incoming / "*"))
    service.start(stream, str(tmp_path / "ckpt"), available_now=True, dedupe=False).awaitTermination()
    assert _same(counting_service.channel_counts(spark, root), want)


def _copy_tables(spark, source, target, records):
    tables.catalog_responses(spark, source).write.parquet(f"{target}/catalog_responses.parquet")
    records.write.parquet(f"{target}/topic_records.parquet")
    return str(target)


def test_streams_read_a_folder_of_part_files(spark, sf0001, tmp_path):
    records = tables.topic_records(spark, sf0001)
    folder = _copy_tables(spark, sf0001, tmp_path, records.repartition(3))
    assert _same(streams.emote_count_stream(spark, folder), streams.emote_count_stream(spark, sf0001))
    assert _same(streams.chat_topic_source(spark, folder), streams.chat_topic_source(spark, sf0001))


def test_jobs_on_a_topic_without_emotes_or_rejects_return_empty_tables(spark, sf0001, tmp_path):
    # A made-up chat line that uses no emote.
    line = ":a!a@a.irc PRIVMSG #b :nothing here"
    one = tables.topic_records(spark, sf0001).limit(1).withColumn("value", F.lit(line).cast("binary"))
    folder = _copy_tables(spark, sf0001, tmp_path, one)
    for job in (
        streams.emote_count_stream,
        streams.emote_total_stream,
        streams.windowed_emote_counts,
        streams.watermarked_emote_counts,
        streams.windowed_emote_counts_per_batch,
        records_jobs.parse_rejects,
    ):
        assert job(spark, folder).count() == 0


def test_per_batch_counts_add_up_to_the_totals(spark, sf0001):
    d, _, _ = _batch_rows(spark, sf0001)
    exact = counts.channel_totals(counts.emote_occurrences(tables.topic_records(spark, sf0001), d))
    found = streams.windowed_emote_counts_per_batch(spark, sf0001)
    assert _same(found.groupBy("channel", "emote").agg(F.sum("count").alias("count")), exact)


def test_compaction_changes_no_count_and_later_batches_add_to_it(spark, sf0001, tmp_path):
    d, want, want_total = _batch_rows(spark, sf0001)
    occ = counts.emote_occurrences(tables.topic_records(spark, sf0001), d)
    root = str(tmp_path / "service")
    service = counting_service.CountingService(d, root)
    service.process_batch(occ.where("offset % 2 = 0"), 0)
    counting_service.compact(spark, root)
    service.process_batch(occ.where("offset % 2 = 1"), 1)
    assert _same(counting_service.channel_counts(spark, root), want)
    counting_service.compact(spark, root)
    assert _same(counting_service.channel_counts(spark, root), want)
    assert _same(counting_service.total_counts(spark, root), want_total)
