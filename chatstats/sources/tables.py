"""Readers for the stored tables, always with an explicit schema.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Giving the
schema up front avoids a footer scan for inference and pins the column types
the operators expect; Spark still prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DIRECTORY_PAGES = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CHANNEL_EMOTE_HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("emote", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

EMOTE_TOTAL_HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("emote", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "feed_lines": FEED_LINES,
    "catalog_responses": CATALOG_RESPONSES,
    "directory_pages": DIRECTORY_PAGES,
    "channel_emote_history": CHANNEL_EMOTE_HISTORY,
    "emote_total_history": EMOTE_TOTAL_HISTORY,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay one stored table as a stream, be it a file or a folder of part files.

    A file stream takes folders or patterns; the pattern matches only the table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_responses")


def directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_pages")


def channel_emote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_emote_history")


def emote_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emote_total_history")
