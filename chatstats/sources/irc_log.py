"""Captured raw chat-server lines as the line table ``line_id, ts, line``.

Captures are stored either as a table (``feed_lines``: id, feed, receive
time, raw line) or as plain text files, one server line per text line. Text
logs carry no time of their own, so ``ts`` is the file's modification time.
A batch read numbers lines with ``monotonically_increasing_id``, unique
within that read. A stream restarts that numbering every micro-batch, so
there ``line_id`` also hashes in the file path: distinct across files with
high probability, not guaranteed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.sources.tables import FEED_LINES

TEXT_LOG = T.StructType([T.StructField("value", T.StringType())])


def read_feed_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All per-channel capture tables in one scan (a union that keeps duplicates)."""
    return spark.read.schema(FEED_LINES).parquet(*paths)


def irc_log_table(feed_lines: DataFrame) -> DataFrame:
    return feed_lines.select("line_id", F.col("received_ts").alias("ts"), "line")


def read_text_log(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text captures to ``line_id, ts, line``; empty lines are kept as they are."""
    reader = spark.readStream if stream else spark.read
    raw = reader.schema(TEXT_LOG).format("text").option("wholetext", "false").load(path)
    meta = F.col("_metadata")
    line_id = F.monotonically_increasing_id()
    if stream:
        line_id = F.xxhash64(meta.getField("file_path"), line_id)
    return raw.select(
        line_id.alias("line_id"),
        meta.getField("file_modification_time").alias("ts"),
        F.col("value").alias("line"),
    )
