"""Batch counting jobs over the stored chat topic.

Every job reads ``topic_records`` and ``catalog_responses`` from ``data_dir``
and counts emote occurrences as defined in ``operators.counts``: distinct
topic positions, chat lines only, words split on U+0020, exact matches
against the dictionary D (the latest usable global set).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables (views named like the tables); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import catalog, chat, counts
from chatstats.sources import tables

# --------------------------------------------------------------- reference SQL

# Distinct positions, decoded chat lines, parsed messages, words, and the
# dictionary D, as DuckDB common table expressions shared by the queries below.
# Times are converted to UTC wall-clock values before any truncation.
CHAT_WORDS_CTES = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value
  FROM topic_records),
lines AS (
  SELECT topic, "partition", "offset", ts, decode(value) AS line
  FROM records WHERE value IS NOT NULL),
bodies AS (
  SELECT topic, "partition", "offset", ts, line,
         CASE WHEN strpos(tail, ':') > 0
              THEN substr(tail, 1, strpos(tail, ':') - 1) || substr(tail, strpos(tail, ':') + 1)
              ELSE tail END AS body
  FROM (SELECT *, substr(line, strpos(line, '#')) AS tail FROM lines WHERE strpos(line, '#') > 0)),
messages AS (
  SELECT topic, "partition", "offset", ts,
         substr(body, 2, strpos(body, ' ') - 2) AS channel,
         substr(body, strpos(body, ' ') + 1) AS message
  FROM bodies WHERE contains(line, 'PRIVMSG') AND strpos(body, ' ') > 0),
words AS (
  SELECT topic, "partition", "offset", ts, channel,
         unnest(ws) AS word, unnest(range(len(ws))) AS pos
  FROM (SELECT *, list_filter(string_split(message, ' '), lambda w: w <> '') AS ws FROM messages)),
versions AS (
  SELECT response_id, fetched_ts, json_extract(body, '$.emoticon_sets."0"') AS s0
  FROM catalog_responses
  WHERE endpoint = 'emoticon_sets' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$.emoticon_sets') = 'OBJECT'
    AND json_type(body, '$.emoticon_sets."0"') = 'ARRAY'),
latest AS (
  SELECT response_id FROM versions ORDER BY fetched_ts DESC, response_id DESC LIMIT 1),
dict AS (
  SELECT DISTINCT json_extract_string(e, '$.code') AS emote
  FROM versions JOIN latest USING (response_id), unnest(json_extract(s0, '$[*]')) AS t(e)
  WHERE json_extract_string(e, '$.code') IS NOT NULL),
occ AS (
  SELECT topic, "partition", "offset", pos, ts, channel, word AS emote
  FROM words WHERE word IN (SELECT emote FROM dict))
"""

HOURLY_CHANNEL_EMOTE_COUNTS_SQL = CHAT_WORDS_CTES + """
SELECT date_trunc('hour', ts) AS window_start, channel, emote, count(*)::BIGINT AS "count"
FROM occ GROUP BY ALL
"""

HOURLY_EMOTE_TOTALS_SQL = CHAT_WORDS_CTES + """
SELECT date_trunc('hour', ts) AS window_start, emote, count(*)::BIGINT AS "count"
FROM occ GROUP BY ALL
"""

CHANNEL_EMOTE_TOTALS_SQL = CHAT_WORDS_CTES + """
SELECT channel, emote, count(*)::BIGINT AS "count" FROM occ GROUP BY ALL
"""

EMOTE_TOTALS_SQL = CHAT_WORDS_CTES + """
SELECT emote, count(*)::BIGINT AS "count" FROM occ GROUP BY ALL
"""

DAILY_CHANNEL_EMOTE_COUNTS_SQL = CHAT_WORDS_CTES + """
SELECT CAST(ts AS DATE) AS day, channel, emote, count(*)::BIGINT AS "count"
FROM occ GROUP BY ALL
"""

DAILY_EMOTE_TOTALS_SQL = CHAT_WORDS_CTES + """
SELECT CAST(ts AS DATE) AS day, emote, count(*)::BIGINT AS "count" FROM occ GROUP BY ALL
"""

TOP_EMOTES_PER_CHANNEL_DAILY_SQL = CHAT_WORDS_CTES + """
SELECT day, channel, rank, emote, "count" FROM (
  SELECT day, channel, emote, "count",
         CAST(row_number() OVER (PARTITION BY day, channel
                                 ORDER BY "count" DESC, emote) AS INTEGER) AS rank
  FROM (SELECT CAST(ts AS DATE) AS day, channel, emote, count(*)::BIGINT AS "count"
        FROM occ GROUP BY ALL))
WHERE rank <= 3
"""

TOP_CHANNELS_PER_EMOTE_SQL = CHAT_WORDS_CTES + """
SELECT emote, rank, channel, "count" FROM (
  SELECT emote, channel, "count",
         CAST(row_number() OVER (PARTITION BY emote
                                 ORDER BY "count" DESC, channel) AS INTEGER) AS rank
  FROM (SELECT channel, emote, count(*)::BIGINT AS "count" FROM occ GROUP BY ALL))
WHERE rank <= 5
"""

HOURLY_EMOTE_SHARES_SQL = CHAT_WORDS_CTES + """
SELECT window_start, emote, "count",
       "count" / sum("count") OVER (PARTITION BY window_start) AS share
FROM (SELECT date_trunc('hour', ts) AS window_start, emote, count(*)::BIGINT AS "count"
      FROM occ GROUP BY ALL)
"""

SLIDING_EMOTE_TOTALS_SQL = CHAT_WORDS_CTES + """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, emote, count(*)::BIGINT AS "count"
FROM (SELECT emote, time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start
      FROM occ, range(4) AS r(k))
GROUP BY ALL
"""

TUMBLING_CHANNEL_EMOTE_COUNTS_SQL = CHAT_WORDS_CTES + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS window_end,
       channel, emote, count(*)::BIGINT AS "count"
FROM occ GROUP BY ALL
"""

MESSAGE_TABLE_SQL = CHAT_WORDS_CTES + """
SELECT topic, "partition", "offset", ts, channel, message FROM messages
"""

MESSAGE_WORDS_SQL = CHAT_WORDS_CTES + """
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, channel, word FROM words
"""

MATCHED_WORDS_SQL = CHAT_WORDS_CTES + """
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, channel, emote FROM occ
"""

CHANNEL_ACTIVITY_HOURLY_SQL = CHAT_WORDS_CTES + """
SELECT date_trunc('hour', m.ts) AS window_start, m.channel,
       count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE coalesce(o.n, 0) > 0)::BIGINT AS emote_messages,
       sum(coalesce(o.n, 0))::BIGINT AS emotes
FROM messages m
LEFT JOIN (SELECT topic, "partition", "offset", count(*) AS n FROM occ GROUP BY ALL) o
  USING (topic, "partition", "offset")
GROUP BY ALL
"""

CHAT_BURST_SESSIONS_SQL = CHAT_WORDS_CTES + """,
per_msg AS (
  SELECT m.channel, m.ts, coalesce(o.n, 0) AS n
  FROM messages m
  LEFT JOIN (SELECT topic, "partition", "offset", count(*) AS n FROM occ GROUP BY ALL) o
    USING (topic, "partition", "offset")),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY channel ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY channel ORDER BY ts) > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM per_msg),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY channel ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged)
SELECT channel, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
       count(*)::BIGINT AS messages, sum(n)::BIGINT AS emotes
FROM numbered GROUP BY channel, sid
"""

# Hourly per-channel rows with their UUID-shaped MD5 ids, selected from occ.
STAMPED_CHANNEL_ROWS_SELECT = """
SELECT lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
             || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS id,
       emote, channel, "count", "timestamp"
FROM (SELECT md5(concat_ws(' ', strftime(window_start, '%Y-%m-%dT%H:%M:%S.%fZ'), channel, emote)) AS h, *
      FROM (SELECT date_trunc('hour', ts) AS "timestamp", date_trunc('hour', ts) AS window_start,
                   channel, emote, count(*)::BIGINT AS "count"
            FROM occ GROUP BY ALL))
"""

STAMPED_HOURLY_CHANNEL_ROWS_SQL = CHAT_WORDS_CTES + STAMPED_CHANNEL_ROWS_SELECT

STAMPED_HOURLY_TOTAL_ROWS_SQL = CHAT_WORDS_CTES + """
SELECT lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
             || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS id,
       emote, "count", "timestamp"
FROM (SELECT md5(concat_ws(' ', strftime(window_start, '%Y-%m-%dT%H:%M:%S.%fZ'), emote)) AS h, *
      FROM (SELECT date_trunc('hour', ts) AS "timestamp", date_trunc('hour', ts) AS window_start,
                   emote, count(*)::BIGINT AS "count"
            FROM occ GROUP BY ALL))
"""

EMOTE_FIRST_SEEN_SQL = CHAT_WORDS_CTES + """
SELECT channel, emote, min(ts) AS first_seen, count(*)::BIGINT AS "count" FROM occ GROUP BY ALL
"""

DAILY_CHANNEL_DIVERSITY_SQL = CHAT_WORDS_CTES + """
SELECT CAST(ts AS DATE) AS day, channel, count(DISTINCT emote)::BIGINT AS emotes,
       count(*)::BIGINT AS occurrences
FROM occ GROUP BY ALL
"""

WEEK_OVER_WEEK_SQL = CHAT_WORDS_CTES + """
SELECT emote, coalesce(l.last_week, 0)::BIGINT AS last_week, coalesce(t.this_week, 0)::BIGINT AS this_week
FROM (SELECT emote, sum("count") AS last_week FROM emote_total_history GROUP BY emote) l
FULL OUTER JOIN (SELECT emote, count(*) AS this_week FROM occ GROUP BY emote) t USING (emote)
"""

# ------------------------------------------------------------------- helpers


def load_inputs(spark: SparkSession, data_dir: str):
    """The stored topic and the validated counting dictionary."""
    records = tables.topic_records(spark, data_dir)
    dictionary = catalog.load_dictionary(tables.catalog_responses(spark, data_dir))
    return records, dictionary


def occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    records, dictionary = load_inputs(spark, data_dir)
    return counts.emote_occurrences(records, dictionary)


# ---------------------------------------------------------------------- jobs


def emote_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly occurrences per channel and emote over the whole stored topic."""
    return counts.hourly_channel_counts(occurrences(spark, data_dir))


def emote_total_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly occurrences per emote across all channels."""
    return counts.hourly_totals(occurrences(spark, data_dir))


def channel_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per channel and emote, without time windows."""
    return counts.channel_totals(occurrences(spark, data_dir))


def emote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per emote over the whole topic."""
    return counts.emote_totals(occurrences(spark, data_dir))


def channel_emote_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occurrences per channel and emote (UTC days)."""
    return counts.daily_channel_counts(occurrences(spark, data_dir))


def top_emotes_per_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most used emotes of each channel on each day."""
    return counts.top_emotes_per_channel_daily(occurrences(spark, data_dir), k=3)


def top_channels_per_emote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each emote, the five channels that used it most."""
    return counts.top_channels_per_emote(occurrences(spark, data_dir), k=5)


def emote_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emote's share of all occurrences in each hour."""
    return counts.hourly_shares(occurrences(spark, data_dir))


def sliding_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall occurrences in one-hour windows sliding every 15 minutes."""
    return counts.sliding_totals(occurrences(spark, data_dir), 60, 15)


def messages_per_channel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, messages with emotes, and occurrences per channel and hour."""
    records, dictionary = load_inputs(spark, data_dir)
    return counts.messages_per_channel_hourly(counts.message_activity(records, dictionary))


def chat_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel chat bursts closed by five quiet minutes."""
    records, dictionary = load_inputs(spark, data_dir)
    activity = counts.message_activity(records, dictionary, counts.SESSION_BUCKET_MINUTES)
    return counts.chat_sessions(activity, 5).select(
        "channel", "session_start", "session_end", "messages", "emotes"
    )


def stamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-channel rows with deterministic ids and one time per window."""
    return counts.stamp_channel_rows(emote_count_batch(spark, data_dir))


def match_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of chat messages that are dictionary emotes."""
    return occurrences(spark, data_dir).select(
        *chat.POSITION, "pos", "channel", "emote"
    )


def week_over_week_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals of last week against this week's occurrences, per emote."""
    last = (
        tables.emote_total_history(spark, data_dir)
        .groupBy("emote")
        .agg(F.sum("count").cast("bigint").alias("last_week"))
    )
    this = counts.emote_totals(occurrences(spark, data_dir)).withColumnRenamed(
        "count", "this_week"
    )
    return last.join(this, "emote", "full").select(
        "emote",
        F.coalesce("last_week", F.lit(0)).cast("bigint").alias("last_week"),
        F.coalesce("this_week", F.lit(0)).cast("bigint").alias("this_week"),
    )


def emote_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each emote was first used in each channel over the stored topic."""
    return counts.first_seen(occurrences(spark, data_dir))


def channel_emote_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emotes and occurrences per channel and day."""
    return counts.daily_diversity(occurrences(spark, data_dir))
