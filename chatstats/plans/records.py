"""Record-level jobs over the stored chat topic: decode, deduplicate, parse.

These expose the intermediate tables of the counting pipeline (decoded lines,
envelope bodies, messages, words) and the data-quality outputs around it
(deduplicated topic, rejected records, records produced late).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import chat, sequence
from chatstats.plans.counting import MESSAGE_TABLE_SQL, MESSAGE_WORDS_SQL
from chatstats.session import fresh_dir
from chatstats.sinks import tables as sink_tables
from chatstats.sources import tables

# Offsets per bucket in the late-record scan: bounds the rows one task orders
# for a single busy topic partition.
OFFSET_BUCKET = 1 << 20

LATE_AFTER_US = 10 * 60 * 1_000_000

# A producer retry re-sends a line within a few seconds of the first send.
RESEND_WITHIN_US = 10 * 1_000_000

DECODED_RECORD_VALUES_SQL = """
SELECT CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS line,
       timezone('UTC', "timestamp") AS ts
FROM topic_records
"""

DISTINCT_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", value,
       timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM topic_records
"""

ENVELOPE_BODIES_SQL = """
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS line
  FROM topic_records WHERE value IS NOT NULL),
tails AS (
  SELECT *, CASE WHEN strpos(line, '#') > 0 THEN substr(line, strpos(line, '#')) END AS tail
  FROM lines)
SELECT topic, "partition", "offset",
       CASE WHEN tail IS NULL THEN NULL
            WHEN strpos(tail, ':') > 0
            THEN substr(tail, 1, strpos(tail, ':') - 1) || substr(tail, strpos(tail, ':') + 1)
            ELSE tail END AS body
FROM tails
"""

PARSE_REJECTS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_records),
lines AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS line FROM records),
tails AS (
  SELECT *, CASE WHEN strpos(line, '#') > 0 THEN substr(line, strpos(line, '#')) END AS tail
  FROM lines),
bodies AS (
  SELECT *, CASE WHEN strpos(tail, ':') > 0
                 THEN substr(tail, 1, strpos(tail, ':') - 1) || substr(tail, strpos(tail, ':') + 1)
                 ELSE tail END AS body
  FROM tails),
judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN NOT contains(line, 'PRIVMSG') THEN NULL
                 WHEN tail IS NULL THEN 'no_channel'
                 WHEN strpos(body, ' ') = 0 THEN 'no_message' END AS reason
  FROM bodies)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", line, reason
FROM judged WHERE reason IS NOT NULL
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us(prev_max) - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM m WHERE epoch_us(prev_max) - epoch_us("timestamp") > 600000000
"""

RESENT_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM topic_records WHERE value IS NOT NULL),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts
  FROM r)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us("timestamp") - epoch_us(prev_ts))::BIGINT AS gap_us
FROM p WHERE epoch_us("timestamp") - epoch_us(prev_ts) <= 10000000
"""

def record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored record decoded to ``line, ts``; repeats included."""
    return chat.record_values(tables.topic_records(spark, data_dir))


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic with one row per position and return the written table."""
    deduped = chat.dedupe_topic_records(tables.topic_records(spark, data_dir))
    path = os.path.join(fresh_dir(spark, "topic_records_deduped"), "data")
    sink_tables.write_parquet(deduped, path, mode="overwrite")
    return spark.read.parquet(path)


def strip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope body per distinct record (null when the line has no '#')."""
    return chat.strip_envelope(tables.topic_records(spark, data_dir))


def parse_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat message table: position, time, channel and message."""
    return chat.parse_chat(tables.topic_records(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty word of each distinct chat message."""
    return chat.tokenize(tables.topic_records(spark, data_dir))


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable records to a quarantine table and return it."""
    rejects = chat.parse_rejects(tables.topic_records(spark, data_dir))
    path = os.path.join(fresh_dir(spark, "parse_quarantine"), "data")
    sink_tables.write_parquet(rejects, path, mode="overwrite", partition_by=["reason"])
    return sink_tables.read_written(spark, path, rejects.schema).select(
        *chat.POSITION, "timestamp", "line", "reason"
    )


def late_records(records: DataFrame, threshold_us: int = LATE_AFTER_US) -> DataFrame:
    """Records produced more than ``threshold`` before a record stored ahead of them."""
    positions = chat.dedupe_positions(records.select(*chat.POSITION, "timestamp"))
    scanned = sequence.max_before(
        positions,
        ["topic", "partition"],
        ["offset"],
        "timestamp",
        F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)),
        "prev_max",
    )
    lateness = F.unix_micros("prev_max") - F.unix_micros("timestamp")
    return scanned.select(
        *chat.POSITION, "timestamp", lateness.alias("lateness_us")
    ).where(F.col("lateness_us") > threshold_us)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records produced over ten minutes before an earlier-offset record of their partition."""
    return late_records(tables.topic_records(spark, data_dir))


def resent_records(records: DataFrame, within_us: int = RESEND_WITHIN_US) -> DataFrame:
    """Records repeating the exact line of a record sent at most ``within`` earlier.

    Producer retries re-send a line at a new offset a few seconds later, so it
    counts twice; exact copies of one position (segments read twice) are not
    re-sends and collapse first. Per topic and line value, the previous send
    comes from one ordered pass over time buckets (``sequence.previous_within``),
    so a line repeated very often is spread over many tasks, no pairs are
    formed, and the records are shuffled once.
    """
    positions = records.where(F.col("value").isNotNull()).select(
        *chat.POSITION, "timestamp", "value"
    )
    scanned = sequence.previous_within(
        positions,
        ["topic", "value"],
        ["timestamp", "partition", "offset"],
        "timestamp",
        within_us,
        "_prev",
        distinct=True,
    )
    gap = F.unix_micros("timestamp") - F.unix_micros("_prev")
    return scanned.where(F.col("_prev").isNotNull()).select(
        *chat.POSITION, "timestamp", gap.alias("gap_us")
    )


def resent_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the producer sent again within ten seconds, with the gap."""
    return resent_records(tables.topic_records(spark, data_dir))
