"""Operators over chat records and raw feed lines.

Topic records can be read twice (a segment re-read after a failure) and then
appear as exact copies sharing ``(topic, partition, offset)``. A position
always holds the same record, so one row per position is kept. Deduplication
is a shuffle, so the operators here parse narrowly first and deduplicate the
smallest payload a job needs: positions plus the parsed fields, never the raw
record bytes.

Deduplication hash-partitions on ``(topic, partition, offset)`` only, even when
a record has several rows (one per word), so every row of a record lands in
the same task and later per-record aggregation needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.functions import text, times
from chatstats.session import partition_by

POSITION = ["topic", "partition", "offset"]


def dedupe_positions(df: DataFrame) -> DataFrame:
    """Drop copies of rows read twice: one row per topic position (and word).

    Every column must be a function of the position columns in ``df`` (plus
    ``pos`` for per-word rows), since rows sharing them come from copies of one
    record. A plain ``distinct`` after hash-partitioning on the position is
    then exact, and runs as a keys-only hash aggregate with no sort, unlike
    ``dropDuplicates`` over string columns.
    """
    return partition_by(df, *POSITION).distinct()


def record_values(records: DataFrame) -> DataFrame:
    """Decode every record value to a text line, dropping the key; repeats kept."""
    return records.select(
        text.decode_utf8(F.col("value")).alias("line"), F.col("timestamp").alias("ts")
    )


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with a value, decoded to ``line``; not yet deduplicated."""
    return records.where(F.col("value").isNotNull()).select(
        *POSITION,
        F.col("timestamp").alias("ts"),
        text.decode_utf8(F.col("value")).alias("line"),
    )


def dedupe_topic_records(records: DataFrame) -> DataFrame:
    """One row per distinct topic position, with the stored columns unchanged."""
    return dedupe_positions(
        records.select(*POSITION, "value", "timestamp", "timestampType")
    )


def strip_envelope(records: DataFrame) -> DataFrame:
    """Per distinct record: the line from its first '#', minus one ':'."""
    body = decoded_records(records).select(
        *POSITION, text.envelope_body(F.col("line")).alias("body")
    )
    return dedupe_positions(body)


def parsed_messages(records: DataFrame, with_sender: bool = False) -> DataFrame:
    """Usable chat records split into channel and message; narrow, not deduplicated.

    Both tests run on the raw bytes before decoding, so unusable records cost
    no decoding and the parse below is evaluated once per kept row: a filter on
    the parsed ``message`` column would be pushed below the parse and inline it
    many times over. The parse itself works from character positions
    (``text.channel_and_message``), without regular expressions. Testing the raw bytes is exact because repairing invalid
    UTF-8 never adds or removes ASCII characters. Records without a '#', or
    without a space after it, are left out here (see ``parse_rejects``).
    ``with_sender`` adds who wrote the message as ``sender``.
    """
    raw = F.col("value").cast("string")
    chat = records.where(
        F.col("value").isNotNull() & text.is_chat(raw) & text.has_message(raw)
    ).select(
        *POSITION,
        F.col("timestamp").alias("ts"),
        text.decode_utf8(F.col("value")).alias("line"),
    )
    extra = [text.sender(F.col("line")).alias("sender")] if with_sender else []
    tails = chat.select(*POSITION, "ts", text.hash_tail(F.col("line")).alias("_tail"), *extra)
    channel, message = text.channel_and_message(F.col("_tail"))
    kept = ["sender"] if with_sender else []
    return tails.select(*POSITION, "ts", channel.alias("channel"), message.alias("message"), *kept)


def parse_chat(records: DataFrame) -> DataFrame:
    """The chat message table: one row per distinct usable chat record."""
    return dedupe_positions(parsed_messages(records))


def record_words(messages: DataFrame) -> DataFrame:
    """One row per non-empty word of each message, with its 0-based position."""
    return messages.select(
        *POSITION,
        "ts",
        "channel",
        F.posexplode(text.message_words(F.col("message"))).alias("pos", "word"),
    )


def tokenize(records: DataFrame) -> DataFrame:
    """Words of every distinct chat message, exactly as split."""
    words = record_words(parsed_messages(records)).select(
        *POSITION, F.col("pos").cast("int").alias("pos"), "channel", "word"
    )
    return dedupe_positions(words)


def parse_rejects(records: DataFrame) -> DataFrame:
    """Records the counting job cannot use, with the reason.

    ``null_value`` for a missing value; for chat lines, ``no_channel`` when the
    line has no '#' and ``no_message`` when the body has no space. All tests run
    on the raw bytes, as in ``parsed_messages``; only rejected values are decoded.
    """
    raw = F.col("value").cast("string")
    rejected = records.where(F.col("value").isNull() | (text.is_chat(raw) & ~text.has_message(raw)))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.instr(raw, "#") == 0, F.lit("no_channel"))
        .otherwise(F.lit("no_message"))
    )
    judged = rejected.select(
        *POSITION, "timestamp", text.decode_utf8(F.col("value")).alias("line"), reason.alias("reason")
    )
    return dedupe_positions(judged)


# ---------------------------------------------------------------- feed lines


def irc_lines(feed_lines: DataFrame) -> DataFrame:
    """The raw line table: id, capture time and untouched text."""
    return feed_lines.select("line_id", F.col("received_ts").alias("ts"), "line")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union per-channel feeds into one line stream, duplicates kept."""
    merged = feeds[0]
    for other in feeds[1:]:
        merged = merged.unionByName(other)
    return merged


def drop_keepalives(lines: DataFrame, daemon: str = text.DEFAULT_DAEMON) -> DataFrame:
    """Remove lines that fully match ``PING <daemon>``."""
    return lines.where(~text.is_keepalive(F.col("line"), daemon))


def chat_lines(lines: DataFrame) -> DataFrame:
    """Keep lines containing 'PRIVMSG' anywhere."""
    return lines.where(text.is_chat(F.col("line")))


def line_kind(line, daemon: str = text.DEFAULT_DAEMON):
    return (
        F.when(text.is_keepalive(line, daemon), F.lit("keepalive"))
        .when(text.is_chat(line), F.lit("chat"))
        .otherwise(F.lit("other"))
    )


def feed_line_kinds(feed_lines: DataFrame, daemon: str = text.DEFAULT_DAEMON) -> DataFrame:
    """Daily line counts per feed and kind (keepalive, chat, other)."""
    return (
        feed_lines.select(
            times.utc_day("received_ts").alias("day"),
            "feed",
            line_kind(F.col("line"), daemon).alias("kind"),
        )
        .groupBy("day", "feed", "kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
