"""Jobs that write the count tables: idempotent appends, upserts and rebuilds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import counts
from chatstats.plans.counting import (
    CHAT_WORDS_CTES,
    STAMPED_CHANNEL_ROWS_SELECT,
    occurrences,
)
from chatstats.session import fresh_dir
from chatstats.sinks import tables as sink_tables
from chatstats.sources import tables

# The stored per-channel rows (count widened) plus this week's stamped hourly rows.
UPSERTED_CHANNEL_COUNTS_SQL = (
    CHAT_WORDS_CTES
    + ",\nstamped AS (" + STAMPED_CHANNEL_ROWS_SELECT + ")"
    + """
SELECT id, emote, channel, "count"::BIGINT AS "count", timezone('UTC', "timestamp") AS "timestamp"
FROM channel_emote_history
UNION ALL
SELECT id, emote, channel, "count", "timestamp" FROM stamped
"""
)


def hourly_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.stamp_channel_rows(counts.hourly_channel_counts(occurrences(spark, data_dir)))


def hourly_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.stamp_total_rows(counts.hourly_totals(occurrences(spark, data_dir)))


def channel_counts_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recounted hours to the per-channel table, in place of earlier counts."""
    path = os.path.join(fresh_dir(spark, "tables"), sink_tables.CHANNEL_COUNTS_TABLE)
    span = sink_tables.time_span(tables.topic_records(spark, data_dir), "timestamp")
    return sink_tables.replace_hours(spark, hourly_channel_rows(spark, data_dir), path, span)


def total_counts_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recounted hours to the overall table, in place of earlier counts."""
    path = os.path.join(fresh_dir(spark, "tables"), sink_tables.TOTAL_COUNTS_TABLE)
    span = sink_tables.time_span(tables.topic_records(spark, data_dir), "timestamp")
    return sink_tables.replace_hours(spark, hourly_total_rows(spark, data_dir), path, span)


def upsert_counts(spark: SparkSession, stored: DataFrame, new_rows: DataFrame, path: str) -> DataFrame:
    """Merge ``new_rows`` into the table at ``path``, seeded from ``stored`` when new.

    Rows are keyed by id: existing rows stay unchanged and only unknown ids
    are added, so running the merge again, or on overlapping input, changes
    nothing.
    """
    if sink_tables.read_if_exists(spark, path) is None:
        seed = stored.select("id", "emote", "channel", F.col("count").cast("bigint").alias("count"), "timestamp")
        sink_tables.append_new_rows(spark, seed, path)
    return sink_tables.append_new_rows(spark, new_rows, path)


def counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-channel table with this week's hourly counts merged in."""
    path = os.path.join(fresh_dir(spark, "tables"), sink_tables.CHANNEL_COUNTS_TABLE)
    return upsert_counts(
        spark,
        tables.channel_emote_history(spark, data_dir),
        hourly_channel_rows(spark, data_dir),
        path,
    )


def topic_line_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild both count tables from the whole stored topic, replacing their contents.

    The tables lie in the folder ``root``, by default a new one.
    """
    root = root or fresh_dir(spark, "tables")
    occ = occurrences(spark, data_dir)
    per_channel = counts.hourly_channel_counts(occ).persist()
    try:
        channel_path = os.path.join(root, sink_tables.CHANNEL_COUNTS_TABLE)
        total_path = os.path.join(root, sink_tables.TOTAL_COUNTS_TABLE)
        sink_tables.replace_table(counts.stamp_channel_rows(per_channel), channel_path)
        totals = per_channel.groupBy("window_start", "emote").agg(
            F.sum("count").cast("bigint").alias("count")
        )
        sink_tables.replace_table(counts.stamp_total_rows(totals), total_path)
    finally:
        per_channel.unpersist()
    return spark.read.parquet(channel_path)
