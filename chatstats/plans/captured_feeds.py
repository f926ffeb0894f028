"""Jobs on the captured feeds of followed channels: recounts and outages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.functions import times
from chatstats.operators import catalog, counts, roster
from chatstats.plans.counting import CHAT_WORDS_CTES
from chatstats.plans.roster_jobs import FORWARDED_LINES_SQL, ROSTER_CTES, followed_chat, stored_stints
from chatstats.session import fresh_dir, materialize
from chatstats.sinks import tables as sink_tables
from chatstats.sources import tables
from chatstats.streaming.counting_service import new_occurrences

OUTAGE_MINUTES = 10

# Forwarded lines stand in for topic records in the counting query.
FEED_RECOUNT_SQL = "WITH forwarded AS (" + FORWARDED_LINES_SQL + """),
records AS (
  SELECT 'feeds' AS topic, 0 AS "partition", line_id AS "offset", received_ts AS ts, encode(line) AS value
  FROM forwarded),
""" + CHAT_WORDS_CTES[CHAT_WORDS_CTES.index("lines AS (") :] + """
SELECT date_trunc('hour', ts) AS window_start, channel, emote, count(*)::BIGINT AS "count"
FROM occ GROUP BY ALL
"""

FEED_OUTAGES_SQL = ROSTER_CTES + """,
closed AS (
  SELECT channel, valid_from, coalesce(valid_to, (SELECT max(snapshot_ts) FROM kept)) AS valid_to FROM stints),
points AS (
  SELECT channel, valid_from, unnest([valid_from, valid_to]) AS ts FROM closed
  UNION ALL
  SELECT c.channel, c.valid_from, f.received_ts FROM closed c
  JOIN feed_lines f ON f.feed = c.channel AND f.received_ts BETWEEN c.valid_from AND c.valid_to)
SELECT channel, timezone('UTC', ts) AS gap_start, timezone('UTC', next_ts) AS gap_end
FROM (SELECT *, lead(ts) OVER (PARTITION BY channel, valid_from ORDER BY ts) AS next_ts FROM points)
WHERE next_ts - ts > INTERVAL 10 MINUTE
"""


def feed_recount(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly emote counts from the raw lines of followed channels, for hours the topic has lost.

    Writes the per-channel and the overall counts table in the folder ``root``
    (by default a new one), in place of what they have of the recounted hours,
    so a rerun changes nothing. Every captured line counts by itself.
    """
    root = root or fresh_dir(spark, "recount")
    dictionary = catalog.load_dictionary(tables.catalog_responses(spark, data_dir))
    lines = followed_chat(tables.feed_lines(spark, data_dir), stored_stints(spark, data_dir))
    records = lines.select(
        F.lit("feeds").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("line_id").alias("offset"),
        F.col("received_ts").alias("timestamp"),
        F.encode("line", "UTF-8").alias("value"),
    )
    per_channel = materialize(counts.hourly_channel_counts(new_occurrences(records, dictionary, dedupe=False)))
    totals = per_channel.groupBy("window_start", "emote").agg(F.sum("count").alias("count"))
    span = sink_tables.time_span(tables.feed_lines(spark, data_dir), "received_ts")
    sink_tables.replace_hours(
        spark, counts.stamp_total_rows(totals), os.path.join(root, sink_tables.TOTAL_COUNTS_TABLE), span
    )
    stored = sink_tables.replace_hours(
        spark, counts.stamp_channel_rows(per_channel), os.path.join(root, sink_tables.CHANNEL_COUNTS_TABLE), span
    )
    return stored.select(F.col("timestamp").alias("window_start"), "channel", "emote", "count")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of over ten minutes in which a followed channel's feed delivered nothing at all.

    A channel still followed is judged up to the last complete crawl.
    """
    last_kept = (
        roster.kept_snapshots(tables.directory_pages(spark, data_dir)).agg(times.as_micros(F.max("snapshot_ts"))).first()[0]
    )
    end = times.micros_lit(last_kept) if last_kept is not None else F.lit(None).cast("timestamp")
    stints = stored_stints(spark, data_dir).withColumn("valid_to", F.coalesce("valid_to", end))
    return roster.quiet_spans(tables.feed_lines(spark, data_dir), stints, OUTAGE_MINUTES)
