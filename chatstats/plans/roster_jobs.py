"""Roster jobs: directory crawls, followed-channel rosters, churn and the chat gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.functions import times
from chatstats.operators import chat, counts, roster
from chatstats.plans.counting import CHAT_WORDS_CTES, load_inputs
from chatstats.session import fresh_dir, materialize
from chatstats.sinks import topic as topic_sink
from chatstats.sources import tables
from chatstats.streaming import roster_service

N = roster.ROSTER_SIZE

# Directory pages, kept snapshots, entries, rosters (n = 10) and statuses as
# DuckDB common table expressions.
ROSTER_CTES = """
WITH pages AS (
  SELECT snapshot_ts, page_no, http_status, body,
         http_status = 200 AND json_valid(body)
           AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS ok
  FROM directory_pages),
health AS (
  SELECT snapshot_ts, count(*)::BIGINT AS pages, count(*) FILTER (WHERE NOT ok)::BIGINT AS failed
  FROM pages GROUP BY snapshot_ts),
kept AS (SELECT snapshot_ts FROM health WHERE failed = 0),
raw_entries AS (
  SELECT snapshot_ts, page_no, body,
         unnest(d) AS e, unnest(range(len(d))) AS pos
  FROM (SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE ok)),
entries AS (
  SELECT snapshot_ts, page_no, CAST(pos AS INTEGER) AS pos,
         json_extract_string(e, '$.user_name') AS user_name,
         CASE WHEN json_type(e, '$.viewer_count') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e, '$.viewer_count') AS BIGINT) END AS viewer_count,
         json_extract_string(body, '$.pagination.cursor') AS cursor,
         replace(lower(json_extract_string(e, '$.user_name')), ' ', '') AS channel
  FROM raw_entries WHERE json_extract_string(e, '$.user_name') IS NOT NULL),
kept_entries AS (SELECT * FROM entries WHERE snapshot_ts IN (SELECT snapshot_ts FROM kept)),
firsts AS (
  SELECT snapshot_ts, channel, page_no, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts, channel ORDER BY page_no, pos) AS rn
    FROM kept_entries) WHERE rn = 1),
rosters AS (
  SELECT snapshot_ts, channel, rank FROM (
    SELECT snapshot_ts, channel,
           CAST(row_number() OVER (PARTITION BY snapshot_ts ORDER BY page_no, pos) AS INTEGER) AS rank
    FROM firsts) WHERE rank <= 10),
links AS (
  SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts FROM kept),
prev_rosters AS (
  SELECT l.snapshot_ts, r.channel FROM links l JOIN rosters r ON r.snapshot_ts = l.prev_ts),
statuses AS (
  SELECT coalesce(c.snapshot_ts, p.snapshot_ts) AS snapshot_ts,
         coalesce(c.channel, p.channel) AS channel,
         CASE WHEN p.channel IS NULL THEN 'started'
              WHEN c.channel IS NULL THEN 'stopped' ELSE 'kept' END AS status
  FROM (SELECT snapshot_ts, channel FROM rosters) c
  FULL OUTER JOIN prev_rosters p ON c.snapshot_ts = p.snapshot_ts AND c.channel = p.channel),
stints AS (
  SELECT channel, snapshot_ts AS valid_from, next_ts AS valid_to FROM (
    SELECT *, lead(snapshot_ts) OVER (PARTITION BY channel ORDER BY snapshot_ts) AS next_ts
    FROM statuses WHERE status <> 'kept') WHERE status = 'started')
"""

DIRECTORY_ENTRIES_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, page_no, pos, user_name, viewer_count, cursor
FROM entries
"""

NORMALIZED_CHANNELS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, page_no, pos, user_name, channel FROM entries
"""

FAILED_SNAPSHOTS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, pages, failed FROM health WHERE failed > 0
"""

FIRST_POSITIONS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, page_no, pos FROM firsts
"""

ROSTERS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, rank FROM rosters
"""

ROSTER_POSITIONS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, rank AS position FROM rosters
"""

VIEWER_TOP_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, viewer_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_ts
                                    ORDER BY viewer_count DESC, channel) AS INTEGER) AS rank
  FROM (SELECT snapshot_ts, channel, max(viewer_count) AS viewer_count FROM kept_entries
        WHERE viewer_count IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

NAME_COLLISIONS_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, list_sort(list(DISTINCT user_name)) AS names
FROM kept_entries GROUP BY snapshot_ts, channel HAVING count(DISTINCT user_name) >= 2
"""

ROSTER_STATUSES_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel, status FROM statuses
"""

ROSTER_STARTED_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel FROM statuses WHERE status = 'started'
"""

ROSTER_STOPPED_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel FROM statuses WHERE status = 'stopped'
"""

ROSTER_KEPT_SQL = ROSTER_CTES + """
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts, channel FROM statuses WHERE status = 'kept'
"""

ROSTER_CHURN_SQL = ROSTER_CTES + """
SELECT timezone('UTC', k.snapshot_ts) AS snapshot_ts,
       count(*) FILTER (WHERE s.status = 'started')::BIGINT AS started,
       count(*) FILTER (WHERE s.status = 'kept')::BIGINT AS kept,
       count(*) FILTER (WHERE s.status = 'stopped')::BIGINT AS stopped
FROM kept k LEFT JOIN statuses s USING (snapshot_ts) GROUP BY k.snapshot_ts
"""

ROSTER_STINTS_SQL = ROSTER_CTES + """
SELECT channel, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
FROM stints
"""

CHANNEL_TENURE_SQL = ROSTER_CTES + """
SELECT channel, count(*)::BIGINT AS stints,
       sum((epoch_us(coalesce(valid_to, (SELECT max(snapshot_ts) FROM kept))) - epoch_us(valid_from))
           // 1000000)::BIGINT AS seconds
FROM stints GROUP BY channel
"""

# Chat records parsed as in counting, admitted while their channel is on the roster.
_GATE_CTES = CHAT_WORDS_CTES + "," + ROSTER_CTES.strip().removeprefix("WITH") + """,
utc_stints AS (
  SELECT channel, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
  FROM stints),
admitted AS (
  SELECT m.* FROM messages m
  WHERE EXISTS (SELECT 1 FROM utc_stints s WHERE s.channel = m.channel AND m.ts >= s.valid_from
                AND (s.valid_to IS NULL OR m.ts < s.valid_to)))
"""

GATED_MESSAGES_SQL = _GATE_CTES + """
SELECT topic, "partition", "offset", ts, channel FROM admitted
"""

GATED_HOURLY_COUNTS_SQL = _GATE_CTES + """
SELECT date_trunc('hour', o.ts) AS window_start, o.channel, o.emote, count(*)::BIGINT AS "count"
FROM occ o JOIN admitted a USING (topic, "partition", "offset") GROUP BY ALL
"""

ROSTER_COVERAGE_SQL = _GATE_CTES + """
SELECT m.channel, CAST(m.ts AS DATE) AS day, count(*)::BIGINT AS messages,
       count(a.channel)::BIGINT AS on_roster,
       count(a.channel)::DOUBLE / count(*) AS share
FROM messages m LEFT JOIN admitted a USING (topic, "partition", "offset")
GROUP BY ALL
"""

FORWARDED_LINES_SQL = ROSTER_CTES + """
SELECT f.line_id, f.feed, timezone('UTC', f.received_ts) AS received_ts, f.line
FROM feed_lines f
WHERE NOT regexp_full_match(f.line, 'PING :irc.chat.example', 's')
  AND contains(f.line, 'PRIVMSG')
  AND EXISTS (SELECT 1 FROM stints s WHERE s.channel = f.feed AND f.received_ts >= s.valid_from
              AND (s.valid_to IS NULL OR f.received_ts < s.valid_to))
"""


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.directory_pages(spark, data_dir)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory pages parsed once and materialised, for jobs that read them in several branches."""
    return materialize(roster.parsed_pages(_pages(spark, data_dir)))


def _statuses(pages: DataFrame) -> DataFrame:
    return roster.roster_statuses(roster.top_channels(pages, N), roster.kept_snapshots(pages))


def directory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named entries of usable directory pages, in listing order, with cursors."""
    return roster.directory_entries(_pages(spark, data_dir))


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory entries with their channel login (lower case, no U+0020)."""
    return roster.normalize_channels(roster.directory_entries(_pages(spark, data_dir))).select(
        "snapshot_ts", "page_no", "pos", "user_name", "channel"
    )


def failed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots dropped because a page failed, with page counts."""
    return roster.failed_snapshots(_pages(spark, data_dir))


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel of each kept snapshot at its first position."""
    return roster.distinct_channels(_parsed(spark, data_dir))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster: first ten distinct channels per kept snapshot."""
    return roster.top_channels(_parsed(spark, data_dir), N)


def directory_viewer_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten channels per kept snapshot by viewer count."""
    return roster.viewer_top(_parsed(spark, data_dir), N)


def directory_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels reached by several distinct display names within one snapshot."""
    return roster.name_collisions(_parsed(spark, data_dir))


def roster_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels on a kept snapshot's roster that the previous kept roster lacked."""
    return _statuses(_parsed(spark, data_dir)).where("status = 'started'").drop("status")


def roster_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels of the previous kept roster missing from this snapshot's roster."""
    return _statuses(_parsed(spark, data_dir)).where("status = 'stopped'").drop("status")


def roster_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels on both a kept snapshot's roster and the previous kept roster."""
    return _statuses(_parsed(spark, data_dir)).where("status = 'kept'").drop("status")


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels started, kept and stopped per kept snapshot."""
    pages = _parsed(spark, data_dir)
    return roster.roster_churn(_statuses(pages), roster.kept_snapshots(pages))


def roster_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints of each channel on the roster."""
    return roster.roster_intervals(_statuses(_parsed(spark, data_dir)))


def channel_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on the roster per channel (open stints end at the last kept snapshot)."""
    pages = _parsed(spark, data_dir)
    stints = roster.roster_intervals(_statuses(pages))
    last_kept = roster.kept_snapshots(pages).agg(times.as_micros(F.max("snapshot_ts"))).first()[0]
    end = F.coalesce(F.col("valid_to"), times.micros_lit(last_kept))
    micros = F.unix_micros(end) - F.unix_micros("valid_from")
    return stints.groupBy("channel").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum(F.floor(micros / F.lit(1_000_000))).cast("bigint").alias("seconds"),
    )


def roster_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental roster job into a new store and return its status table."""
    root = fresh_dir(spark, "roster_store")
    roster_service.refresh_roster(spark, _pages(spark, data_dir), root, N)
    return roster_service.read_store(spark, root, "statuses")


def roster_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every roster from scratch; equals what incremental runs store."""
    root = fresh_dir(spark, "roster_replay")
    roster_service.refresh_roster(spark, _pages(spark, data_dir), root, N)
    return roster_service.read_store(spark, root, "rosters")


def stored_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster stints, computed once per job and read back by the gate."""
    return materialize(roster.roster_intervals(_statuses(_parsed(spark, data_dir))))


def _message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, time and channel of each distinct message; the text is not carried along."""
    parsed = chat.parsed_messages(tables.topic_records(spark, data_dir))
    return chat.dedupe_positions(parsed.select(*chat.POSITION, "ts", "channel"))


def roster_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages admitted while their channel was on the roster."""
    messages = _message_times(spark, data_dir)
    return roster.admit(messages, stored_stints(spark, data_dir)).select(
        *chat.POSITION, "ts", "channel"
    )


def gated_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-channel counts over admitted messages only."""
    records, dictionary = load_inputs(spark, data_dir)
    occ = counts.emote_occurrences(records, dictionary)
    return counts.hourly_channel_counts(roster.admit(occ, stored_stints(spark, data_dir)))


def followed_chat(lines: DataFrame, stints: DataFrame) -> DataFrame:
    """Feed lines with chat of channels that were on the roster when the line came; batch or stream."""
    return roster.admit(chat.chat_lines(chat.drop_keepalives(lines)), stints, "feed", "received_ts")


def chat_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forwarding job: chat feed lines admitted by the roster, published to the topic."""
    admitted = materialize(followed_chat(tables.feed_lines(spark, data_dir), stored_stints(spark, data_dir)))
    out = fresh_dir(spark, "chat_topic")
    topic_sink.publish_lines(admitted, path=out)
    return admitted.select("line_id", "feed", "received_ts", "line")


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: chat messages, those sent while on the roster, and their share.

    Every message is marked in one pass (``roster.mark_admitted``), so the
    topic is parsed once and both counts come from one aggregation.
    """
    messages = _message_times(spark, data_dir)
    marked = roster.mark_admitted(messages, stored_stints(spark, data_dir))
    counted = marked.groupBy("channel", times.utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("on_roster").alias("on_roster")
    )
    return counted.select(
        "channel",
        "day",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("on_roster").cast("bigint").alias("on_roster"),
        (F.col("on_roster") / F.col("messages")).alias("share"),
    )
