"""Windowed counting over streams of topic records.

Three ways to cut time, for three needs:

* ``start_event_time_counts`` - tumbling windows by record time, late records
  included. Each batch writes what it adds to the windows to a partition named
  by the batch id, and readers sum these; only positions seen are remembered.
* ``start_watermarked_counts`` - the same windows emitted once, in append
  mode, after the watermark passes their end; records later than the allowed
  delay are dropped. Bounded state, final rows only.
* ``start_per_batch_counts`` - counts restarted every micro-batch and stamped
  with the batch's processing time, as a service cutting batches by arrival
  time does. Results depend on how records are batched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.operators import chat, counts
from chatstats.operators.catalog import Dictionary
from chatstats.sinks.tables import read_written
from chatstats.streaming.counting_service import write_batch_partition, new_occurrences


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_event_time_counts(
    records: DataFrame,
    dictionary: Dictionary,
    interval: str,
    root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    path = os.path.join(root, "additions")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(counts.windowed_counts(batch, interval), path, batch_id)

    occ = new_occurrences(records, dictionary)
    writer = occ.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, "10 seconds").start()


def event_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """The count per window, channel and emote so far."""
    additions = read_written(
        spark,
        os.path.join(root, "additions"),
        "window_start timestamp, window_end timestamp, channel string, emote string, count long, batch_id long",
    )
    return additions.groupBy("window_start", "window_end", "channel", "emote").agg(F.sum("count").alias("count"))


def start_watermarked_counts(
    records: DataFrame,
    dictionary: Dictionary,
    interval: str,
    delay: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    words = chat.record_words(chat.parsed_messages(records))
    occ = (
        dictionary.keep_matches(words, "word")
        .select(*chat.POSITION, "pos", "ts", "channel", F.col("word").alias("emote"))
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark([*chat.POSITION, "pos"])
    )
    windowed = counts.windowed_counts(occ, interval)
    writer = (
        windowed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, "10 seconds").start()


def start_per_batch_counts(
    records: DataFrame,
    dictionary: Dictionary,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "10 seconds",
    dedupe: bool = True,
) -> StreamingQuery:
    occ = new_occurrences(records, dictionary, dedupe)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch = batch.groupBy("channel", "emote").agg(F.count(F.lit(1)).alias("count"))
        stamped = per_batch.select(
            F.current_timestamp().alias("timestamp"), "channel", "emote", "count"
        )
        write_batch_partition(stamped, out, batch_id)

    writer = occ.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_topic_copy(
    records: DataFrame, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Copy the topic to files, one row per position (exact repeats dropped)."""
    distinct = records.select(*chat.POSITION, "timestamp", "value").dropDuplicates(chat.POSITION)
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, "10 seconds").start()
