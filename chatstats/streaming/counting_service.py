"""The counting service: chat records in, per-channel and overall counts out.

One streaming query feeds both output tables from the same micro-batches:

1. parse, split and match each record narrowly (the dictionary is a
   broadcast stream-static semi-join, loaded and checked once at start);
2. drop occurrences already seen, keyed by ``(topic, partition, offset,
   pos)``, in Spark's checkpointed state store, so records read twice count
   once across batches and restarts;
3. in ``foreachBatch``, count the batch's new occurrences per hour, channel
   and emote, and write those deltas, then their per-emote sums, each to a
   partition named by the batch id.

Partitions are written with dynamic overwrite, so a batch replayed after a
failure replaces its own deltas and leaves the tables unchanged. Late records
simply add a delta to their (older) hour; nothing is dropped. The tables that
readers see sum the deltas per key (``channel_counts`` / ``total_counts``);
``compact`` stores those sums when the deltas pile up, and readers go on from there.

Step 2 keeps one state key per occurrence, so its state grows with the
topic. It is needed where copies of a record can arrive (replaying stored
topic dumps that repeat segments); the Kafka source, with a checkpoint,
already reads every offset exactly once per query, so a live topic runs with
``dedupe=False`` and keeps no state at all. Where deduplication is on, the
state lives in RocksDB (the session default, see ``session``), on local disk
rather than in executor memory. A watermark would bound the state but drop
records produced hours late, which must still count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.operators import chat, counts
from chatstats.operators.catalog import Dictionary
from chatstats.sinks.tables import read_written

CHANNEL_DELTAS = "channel_deltas"
TOTAL_DELTAS = "total_deltas"
CHANNEL_KEYS = ["window_start", "channel", "emote"]
TOTAL_KEYS = ["window_start", "emote"]


def new_occurrences(stream: DataFrame, dictionary: Dictionary, dedupe: bool = True) -> DataFrame:
    """Occurrences of a record stream; with ``dedupe``, each topic position and word once."""
    words = chat.record_words(chat.parsed_messages(stream))
    matched = dictionary.keep_matches(words, "word").select(
        *chat.POSITION, "pos", "ts", "channel", F.col("word").alias("emote")
    )
    return matched.dropDuplicates([*chat.POSITION, "pos"]) if dedupe else matched


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class CountingService:
    """Writes hourly count deltas under ``root`` from a stream of topic records."""

    def __init__(self, dictionary: Dictionary, root: str):
        if dictionary.size == 0:
            raise ValueError("refusing to start the counting service with an empty dictionary")
        self.dictionary = dictionary
        self.root = root
        self.channel_path = os.path.join(root, CHANNEL_DELTAS)
        self.total_path = os.path.join(root, TOTAL_DELTAS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        per_channel = counts.hourly_channel_counts(batch).persist()
        try:
            write_batch_partition(per_channel, self.channel_path, batch_id)
            totals = per_channel.groupBy("window_start", "emote").agg(
                F.sum("count").cast("bigint").alias("count")
            )
            write_batch_partition(totals, self.total_path, batch_id)
        finally:
            per_channel.unpersist()

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        available_now: bool = False,
        interval: str = "10 seconds",
        dedupe: bool = True,
    ) -> StreamingQuery:
        occ = new_occurrences(records, self.dictionary, dedupe)
        writer = (
            occ.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .queryName(f"emote_counts_{os.path.basename(self.root)}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval)
        return writer.start()


def _summed(spark: SparkSession, root: str, table: str, keys: list[str]) -> DataFrame:
    """Counts per key: the latest compacted table plus the deltas of later batches."""
    columns = ", ".join(f"{k} {'timestamp' if k == 'window_start' else 'string'}" for k in keys)
    deltas = read_written(spark, os.path.join(root, table), f"{columns}, count long, batch_id long")
    compacted = read_written(spark, os.path.join(root, f"{table}_compacted"), f"{columns}, count long, through long")
    through = compacted.agg(F.coalesce(F.max("through"), F.lit(-1))).first()[0]
    rows = compacted.where(F.col("through") == through).drop("through").unionByName(
        deltas.where(F.col("batch_id") > through).drop("batch_id")
    )
    return rows.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """The per-channel counts table: ``id, emote, channel, count, timestamp``."""
    return counts.stamp_channel_rows(_summed(spark, root, CHANNEL_DELTAS, CHANNEL_KEYS))


def total_counts(spark: SparkSession, root: str) -> DataFrame:
    """The overall counts table: ``id, emote, count, timestamp``."""
    return counts.stamp_total_rows(_summed(spark, root, TOTAL_DELTAS, TOTAL_KEYS))


def compact(spark: SparkSession, root: str) -> None:
    """Store the sums of all batches so far; readers then need no earlier deltas.

    Run it while no batch is being written; without a new batch it does
    nothing. Deltas up to the stored batch and older compacted tables can be
    deleted afterwards.
    """
    for table, keys in ((CHANNEL_DELTAS, CHANNEL_KEYS), (TOTAL_DELTAS, TOTAL_KEYS)):
        deltas = read_written(spark, os.path.join(root, table), "batch_id long")
        compacted = read_written(spark, os.path.join(root, f"{table}_compacted"), "through long")
        last, through = deltas.agg(F.max("batch_id")).first()[0], compacted.agg(F.max("through")).first()[0]
        if last is not None and (through is None or last > through):
            (
                _summed(spark, root, table, keys)
                .withColumn("through", F.lit(last))
                .write.mode("append")
                .partitionBy("through")
                .parquet(os.path.join(root, f"{table}_compacted"))
            )
