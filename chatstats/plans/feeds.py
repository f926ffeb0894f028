"""Jobs over raw lines captured from the per-channel chat feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatstats.operators import chat
from chatstats.session import fresh_dir
from chatstats.sinks import topic as topic_sink
from chatstats.sources import irc_log, tables

LINE_TABLE_SQL = """
SELECT line_id, timezone('UTC', received_ts) AS ts, line FROM feed_lines
"""

ALL_FEED_LINES_SQL = """
SELECT line_id, feed, timezone('UTC', received_ts) AS received_ts, line FROM feed_lines
"""

NON_KEEPALIVE_LINES_SQL = """
SELECT line_id, line FROM feed_lines
WHERE NOT regexp_full_match(line, 'PING :irc.chat.example', 's')
"""

CHAT_FEED_LINES_SQL = """
SELECT line_id, line FROM feed_lines WHERE contains(line, 'PRIVMSG')
"""

DAILY_LINE_KINDS_SQL = """
SELECT CAST(timezone('UTC', received_ts) AS DATE) AS day, feed,
       CASE WHEN regexp_full_match(line, 'PING :irc.chat.example', 's') THEN 'keepalive'
            WHEN contains(line, 'PRIVMSG') THEN 'chat' ELSE 'other' END AS kind,
       count(*)::BIGINT AS lines
FROM feed_lines GROUP BY ALL
"""

PUBLISHED_CHAT_RECORDS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value FROM feed_lines
WHERE contains(line, 'PRIVMSG') AND NOT regexp_full_match(line, 'PING :irc.chat.example', 's')
"""


def irc_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed lines as the line table ``line_id, ts, line``."""
    return irc_log.irc_log_table(tables.feed_lines(spark, data_dir))


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed's lines in one stream: one scan over all capture paths."""
    return irc_log.read_feed_lines(spark, [tables.table_path(data_dir, "feed_lines")])


def drop_keepalives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines without the keep-alive pings."""
    return chat.drop_keepalives(tables.feed_lines(spark, data_dir)).select("line_id", "line")


def chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that carry chat (contain 'PRIVMSG')."""
    return chat.chat_lines(tables.feed_lines(spark, data_dir)).select("line_id", "line")


def feed_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily line counts per feed and kind."""
    return chat.feed_line_kinds(tables.feed_lines(spark, data_dir))


def chat_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chat feed lines as keyless records and return what was written."""
    lines = chat.chat_lines(chat.drop_keepalives(tables.feed_lines(spark, data_dir)))
    out = fresh_dir(spark, "chat_topic")
    topic_sink.publish_lines(lines, path=out)
    return spark.read.parquet(out)
