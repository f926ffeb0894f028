"""Streaming jobs run over the stored topic until it is drained.

Each job reads ``topic_records`` as a file stream with an explicit schema (a
stand-in for the live topic, which ``sources.topic`` reads through the Kafka
connector on a cluster that has it), runs with ``availableNow`` so it stops
once every stored record is processed, and returns the table it maintains.
Checkpoints and tables go to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import catalog
from chatstats.plans.counting import CHAT_WORDS_CTES
from chatstats.plans.captured_feeds import FEED_OUTAGES_SQL, OUTAGE_MINUTES
from chatstats.plans.roster_jobs import ROSTER_CTES, followed_chat, stored_stints
from chatstats.session import fresh_dir
from chatstats.sinks.tables import CHANNEL_COUNTS_TABLE, TOTAL_COUNTS_TABLE, read_written
from chatstats.sources import tables
from chatstats.streaming import count_store, counting_service, forwarding, windows
from chatstats.streaming.offset_ranges import OffsetAudit
from chatstats.streaming.roster_follower import LiveForwarding, SilenceAlerts
from chatstats.streaming.trends import TrendingEmotes

WINDOW = "15 minutes"
WATERMARK_WINDOW = "1 hour"
WATERMARK_DELAY = "10 minutes"

DISTINCT_POSITIONS_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM topic_records
"""

# Stored counts of earlier weeks plus the topic's occurrences, in both count tables.
STORED_COUNT_SUMS_SQL = CHAT_WORDS_CTES + """
SELECT 'channel_emote_occurrences' AS table_name, channel, emote, sum(n)::BIGINT AS "count"
FROM (SELECT channel, emote, "count" AS n FROM channel_emote_history
      UNION ALL SELECT channel, emote, 1 FROM occ) GROUP BY ALL
UNION ALL
SELECT 'emote_occurrences', '', emote, sum(n)::BIGINT
FROM (SELECT emote, "count" AS n FROM emote_total_history UNION ALL SELECT emote, 1 FROM occ) GROUP BY ALL
"""

# Islands of successive offsets per topic partition.
OFFSET_RANGES_SQL = """
WITH offsets AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM topic_records GROUP BY ALL),
numbered AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM offsets)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       (sum(n) - count(*))::BIGINT AS repeats
FROM numbered GROUP BY topic, "partition", island
"""

# Chat lines by the newest complete crawl before them.
LIVE_FORWARDED_SQL = ROSTER_CTES + """,
chat AS (
  SELECT *, (SELECT max(k.snapshot_ts) FROM kept k WHERE k.snapshot_ts <= f.received_ts) AS in_force
  FROM feed_lines f
  WHERE NOT regexp_full_match(line, 'PING :irc.chat.example', 's') AND contains(line, 'PRIVMSG'))
SELECT line_id, feed, timezone('UTC', received_ts) AS received_ts, line, timezone('UTC', in_force) AS roster_ts
FROM chat JOIN rosters r ON r.snapshot_ts = in_force AND r.channel = feed
"""

SILENCE_ALERTS_SQL = "WITH outages AS (" + FEED_OUTAGES_SQL + """),
last_kept AS (
  SELECT timezone('UTC', max(snapshot_ts)) AS ts FROM (
    SELECT snapshot_ts FROM directory_pages GROUP BY snapshot_ts
    HAVING bool_and(http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false)))),
last_roster AS (
  SELECT channel FROM (""" + ROSTER_CTES + """
    SELECT channel FROM rosters WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM kept)))
SELECT channel, gap_start, 'silent' AS event, gap_start + INTERVAL 10 MINUTE AS event_ts FROM outages
UNION ALL
SELECT channel, gap_start, 'over', gap_end FROM outages, last_kept
WHERE NOT (gap_end = ts AND channel IN (SELECT channel FROM last_roster))
"""

# Each occurrence weighs half as much for every day, and every week, before the newest record.
EMOTE_TRENDS_SQL = CHAT_WORDS_CTES + """,
aged AS (
  SELECT emote, epoch_us((SELECT max(ts) FROM records)) - epoch_us(ts) AS age FROM occ),
weights AS (
  SELECT emote, sum(pow(0.5, age / 86400e6)) AS recent, sum(pow(0.5, age / (7 * 86400e6))) AS usual
  FROM aged GROUP BY emote)
SELECT emote, recent, usual, 7 * recent / usual AS trend FROM weights WHERE recent >= 0.001
"""


def _stream_inputs(spark: SparkSession, data_dir: str, name: str):
    dictionary = catalog.load_dictionary(tables.catalog_responses(spark, data_dir))
    records = tables.stream_table(spark, data_dir, "topic_records")
    root = fresh_dir(spark, name)
    return dictionary, records, root, os.path.join(root, "_checkpoint")


def run_counting_service(spark: SparkSession, data_dir: str) -> str:
    """Drain the stored topic through the counting service; return its folder."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "counting_service")
    service = counting_service.CountingService(dictionary, root)
    service.start(records, checkpoint, available_now=True).awaitTermination()
    return root


def emote_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel hourly counts table written by the counting service."""
    return counting_service.channel_counts(spark, run_counting_service(spark, data_dir))


def emote_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall hourly counts table written from the same batches."""
    return counting_service.total_counts(spark, run_counting_service(spark, data_dir))


def windowed_emote_counts(spark: SparkSession, data_dir: str, interval: str = WINDOW) -> DataFrame:
    """Per-channel counts in tumbling event-time windows, late records included."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "event_time_counts")
    windows.start_event_time_counts(
        records, dictionary, interval, root, checkpoint, available_now=True
    ).awaitTermination()
    return windows.event_time_counts(spark, root)


def watermarked_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-channel counts emitted once the watermark passes each window."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "watermarked_counts")
    out = os.path.join(root, "windows")
    windows.start_watermarked_counts(
        records, dictionary, WATERMARK_WINDOW, WATERMARK_DELAY, out, checkpoint, available_now=True
    ).awaitTermination()
    return read_written(
        spark, out, "window_start timestamp, window_end timestamp, channel string, emote string, count long"
    )


def windowed_emote_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel counts restarted every micro-batch, stamped with batch time."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "per_batch_counts")
    out = os.path.join(root, "batches")
    windows.start_per_batch_counts(
        records, dictionary, out, checkpoint, available_now=True
    ).awaitTermination()
    return read_written(
        spark, out, "batch_id long, timestamp timestamp, channel string, emote string, count long"
    )


def chat_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream and copied once per position."""
    records = tables.stream_table(spark, data_dir, "topic_records")
    root = fresh_dir(spark, "topic_copy")
    out = os.path.join(root, "records")
    windows.start_topic_copy(
        records, out, os.path.join(root, "_checkpoint"), available_now=True
    ).awaitTermination()
    return spark.read.parquet(out).select("topic", "partition", "offset", "timestamp", "value")


def count_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service that adds to the stored count tables; return both tables' sums per key."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "count_store")
    store = count_store.CountStore(dictionary, root)
    store.add_earlier_rows(CHANNEL_COUNTS_TABLE, tables.channel_emote_history(spark, data_dir))
    store.add_earlier_rows(TOTAL_COUNTS_TABLE, tables.emote_total_history(spark, data_dir))
    store.start(records, checkpoint, available_now=True).awaitTermination()
    per_channel = count_store.stored_rows(spark, root, CHANNEL_COUNTS_TABLE)
    totals = count_store.stored_rows(spark, root, TOTAL_COUNTS_TABLE).withColumn("channel", F.lit(""))
    rows = per_channel.withColumn("table_name", F.lit(CHANNEL_COUNTS_TABLE)).unionByName(
        totals.withColumn("table_name", F.lit(TOTAL_COUNTS_TABLE))
    )
    return rows.groupBy("table_name", "channel", "emote").agg(F.sum("count").alias("count"))


def chat_forwarding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forwarding service over the stored feeds; return the lines it published.

    The roster is read when the service starts; restart it after a new crawl.
    """
    root = fresh_dir(spark, "forwarding")
    lines = tables.stream_table(spark, data_dir, "feed_lines")
    forwarding.forward(followed_chat(lines, stored_stints(spark, data_dir)), root)
    return forwarding.forwarded_lines(spark, root)


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored topic as a stream: the unbroken ranges of offsets read, and repeated reads in each."""
    root = fresh_dir(spark, "offset_ranges")
    audit = OffsetAudit(spark, root)
    records = tables.stream_table(spark, data_dir, "topic_records")
    audit.start(records, os.path.join(root, "_checkpoint"), available_now=True).awaitTermination()
    return audit.ranges()


def _follow(spark: SparkSession, data_dir: str, service: LiveForwarding | SilenceAlerts) -> None:
    lines, pages = (tables.stream_table(spark, data_dir, name) for name in ("feed_lines", "directory_pages"))
    service.start(lines, pages, os.path.join(service.root, "_checkpoint"), available_now=True).awaitTermination()
    service.finish()


def live_roster_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forwarding service that follows new crawls; return the lines it published, with their rosters' times."""
    service = LiveForwarding(spark, fresh_dir(spark, "live_forwarding"))
    _follow(spark, data_dir, service)
    return service.forwarded()


def silent_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the feeds of followed channels; return the log of alerts when one falls silent and when it is back."""
    service = SilenceAlerts(spark, fresh_dir(spark, "silence_alerts"), gap_minutes=OUTAGE_MINUTES)
    _follow(spark, data_dir, service)
    return service.alerts()


def trending_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend service over the stored topic; return each emote's recent use against its usual use."""
    dictionary, records, root, checkpoint = _stream_inputs(spark, data_dir, "trends")
    service = TrendingEmotes(spark, dictionary, root)
    service.start(records, checkpoint, available_now=True).awaitTermination()
    return service.trends()
