"""Emote matching and counting.

An occurrence is a word of a chat message that equals a dictionary code
exactly (case, white space and Unicode form as stored). Every occurrence
counts, repeats within a message included.

Plan shape for the counting jobs, chosen for very large topics:

* parse, split and match are narrow; the dictionary is a broadcast semi-join
  behind its size check (``catalog.Dictionary``), so only matching words leave
  the scan stage;
* the one wide step before aggregation deduplicates occurrences by
  ``(topic, partition, offset, pos)``, shuffling a few short columns per
  occurrence instead of raw record bytes;
* aggregations use Spark's partial (map-side) aggregation, which also absorbs
  a hot channel: each task sends one row per key it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatstats.functions import ids, text, times
from chatstats.operators import chat, sequence
from chatstats.operators.catalog import Dictionary
from chatstats.session import partition_by

POSITION = chat.POSITION

# Time bucket column of bucketed activity, and the bucket width of session
# scans. A window cannot split a skewed partition, so the width bounds the
# largest task: a channel with a third of a week's rows puts about 1/2000 of
# all rows in each 5-minute bucket. Narrower buckets only add local sessions
# (at most one per channel and bucket), which stay far fewer than messages.
BUCKET = "_bucket"
SESSION_BUCKET_MINUTES = 5


def hour_start(ts: str | Column = "ts") -> Column:
    return times.utc_hour(ts)


def match_emotes(records: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Words of distinct chat messages that are dictionary codes, one row per word."""
    words = chat.record_words(chat.parsed_messages(records))
    matched = dictionary.keep_matches(words, "word").select(
        *POSITION,
        F.col("pos").cast("int").alias("pos"),
        "ts",
        "channel",
        F.col("word").alias("emote"),
    )
    return chat.dedupe_positions(matched)


def emote_occurrences(records: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Deduplicated occurrences: ``topic, partition, offset, pos, ts, channel, emote``."""
    return match_emotes(records, dictionary)


def message_activity(
    records: DataFrame, dictionary: Dictionary, bucket_minutes: int | None = None
) -> DataFrame:
    """One row per distinct chat message with its number of occurrences.

    Each message is exploded into a header row (position 0, no word) plus its
    words at positions 1..n, of which only matches are kept, so one scan feeds
    both. After deduplication the rows of a record share a task and are summed
    without another shuffle (time and channel depend on the position, so they
    are grouping keys rather than aggregated values).

    By default rows are deduplicated on the topic position. With
    ``bucket_minutes`` they are instead partitioned by channel and a time
    bucket (``_bucket``, kept in the output): copies of a record share both,
    so an ordered scan over ``(channel, time)`` that follows (see
    ``chat_sessions``) reuses that partitioning and saves a shuffle.
    """
    messages = chat.parsed_messages(records)
    header_and_words = F.concat(
        F.array(F.lit(None).cast("string")), text.message_words(F.col("message"))
    )
    words = messages.select(
        *POSITION,
        "ts",
        "channel",
        F.posexplode(header_and_words).alias("pos", "word"),
    )
    codes = dictionary.right_side().withColumn("_hit", F.lit(True))
    marked = words.join(codes, words["word"] == codes["emote"], "left").where(
        (F.col("pos") == 0) | F.col("_hit")
    )
    rows = marked.select(*POSITION, "ts", "channel", "pos", F.col("_hit").isNotNull().alias("hit"))
    keys = [*POSITION, "ts", "channel"]
    if bucket_minutes is None:
        deduped = chat.dedupe_positions(rows)
    else:
        bucketed = rows.withColumn(BUCKET, sequence.minute_bucket("ts", bucket_minutes))
        deduped = partition_by(bucketed, "channel", BUCKET).distinct()
        keys.append(BUCKET)
    return deduped.groupBy(*keys).agg(F.count_if(F.col("hit")).alias("emotes"))


# ------------------------------------------------------------------ windows


def hourly_channel_counts(occ: DataFrame) -> DataFrame:
    return occ.groupBy(hour_start().alias("window_start"), "channel", "emote").agg(
        F.count(F.lit(1)).alias("count")
    )


def hourly_totals(occ: DataFrame) -> DataFrame:
    return occ.groupBy(hour_start().alias("window_start"), "emote").agg(
        F.count(F.lit(1)).alias("count")
    )


def channel_totals(occ: DataFrame) -> DataFrame:
    return occ.groupBy("channel", "emote").agg(F.count(F.lit(1)).alias("count"))


def emote_totals(occ: DataFrame) -> DataFrame:
    return occ.groupBy("emote").agg(F.count(F.lit(1)).alias("count"))


def daily_channel_counts(occ: DataFrame) -> DataFrame:
    return occ.groupBy(times.utc_day("ts").alias("day"), "channel", "emote").agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_totals(occ: DataFrame) -> DataFrame:
    return occ.groupBy(times.utc_day("ts").alias("day"), "emote").agg(
        F.count(F.lit(1)).alias("count")
    )


def first_seen(occ: DataFrame) -> DataFrame:
    """Per channel and emote: the earliest record time it occurs at, and its occurrences."""
    return occ.groupBy("channel", "emote").agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("count")
    )


def daily_diversity(occ: DataFrame) -> DataFrame:
    """Per day and channel: distinct emotes used and total occurrences.

    Counted from the per-emote daily counts, so the distinct count is a plain
    row count after one partially aggregated shuffle.
    """
    return daily_channel_counts(occ).groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("emotes"), F.sum("count").cast("bigint").alias("occurrences")
    )


def windowed_counts(occ: DataFrame, interval: str) -> DataFrame:
    """Per-channel counts in tumbling event-time windows aligned to the epoch.

    Works on batch and streaming inputs alike.
    """
    return (
        occ.groupBy(F.window("ts", interval).alias("w"), "channel", "emote")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "channel",
            "emote",
            "count",
        )
    )


def sliding_totals(occ: DataFrame, size_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Overall counts in windows of ``size`` sliding every ``slide``.

    Counts are first reduced per slide-sized step, then each step is spread to
    the ``size / slide`` windows containing it, so the fan-out applies to
    aggregated rows, not to occurrences.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    per_step = occ.groupBy(
        F.window("ts", f"{slide_minutes} minutes").start.alias("step"), "emote"
    ).agg(F.count(F.lit(1)).alias("n"))
    copies = size_minutes // slide_minutes
    spread = per_step.select(
        "emote",
        "n",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(copies - 1)),
                lambda k: F.col("step") - F.make_interval(mins=k * slide_minutes),
            )
        ).alias("window_start"),
    )
    return spread.groupBy("window_start", "emote").agg(F.sum("n").alias("count")).select(
        "window_start",
        (F.col("window_start") + F.make_interval(mins=F.lit(size_minutes))).alias("window_end"),
        "emote",
        "count",
    )


def hourly_shares(occ: DataFrame) -> DataFrame:
    """Each emote's share of all occurrences in its hour."""
    totals = hourly_totals(occ)
    hour = Window.partitionBy("window_start")
    return totals.withColumn("share", F.col("count") / F.sum("count").over(hour))


# -------------------------------------------------------------------- top-k


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """``rank`` 1..k within each group; Spark limits each group before shuffling."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_emotes_per_channel_daily(occ: DataFrame, k: int = 3) -> DataFrame:
    daily = daily_channel_counts(occ)
    return top_k(daily, ["day", "channel"], [F.desc("count"), F.asc("emote")], k).select(
        "day", "channel", "rank", "emote", "count"
    )


def top_channels_per_emote(occ: DataFrame, k: int = 5) -> DataFrame:
    totals = channel_totals(occ)
    return top_k(totals, ["emote"], [F.desc("count"), F.asc("channel")], k).select(
        "emote", "rank", "channel", "count"
    )


# -------------------------------------------------------- activity, sessions


def messages_per_channel_hourly(activity: DataFrame) -> DataFrame:
    return activity.groupBy(hour_start().alias("window_start"), "channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("emotes") > 0).alias("emote_messages"),
        F.sum("emotes").cast("bigint").alias("emotes"),
    )


def chat_sessions(activity: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Per channel, bursts of messages separated by more than ``gap`` of quiet.

    Sessions come from ``sequence.session_totals``, bucketed by time, so a
    channel with a large share of all messages is still spread over many
    tasks. Activity made with ``bucket_minutes`` brings its ``_bucket``
    column and partitioning, which the session pass then reuses.
    """
    order = ["ts", *POSITION]
    if BUCKET in activity.columns:
        bucket = F.col(BUCKET)
    else:
        bucket = sequence.minute_bucket("ts", SESSION_BUCKET_MINUTES)
    sessions = sequence.session_totals(
        activity, ["channel"], order, "ts", gap_minutes * 60_000_000, bucket, sums=["emotes"]
    )
    return sessions.select(
        "channel",
        "session_start",
        (F.col("session_last") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.col("rows").alias("messages"),
        F.col("emotes").cast("bigint").alias("emotes"),
    )


def highlights(occ: DataFrame, min_count: int = 10, factor: int = 5) -> DataFrame:
    """Minutes with at least ``min_count`` occurrences and ``factor`` times the hour before's average minute.

    ``prior_hour`` counts the 60 minutes before, silent ones included;
    ``top_emote`` is the minute's most used emote, the lowest of equal ones.
    The window runs over one row per channel and minute, however busy the chat.
    """
    per_emote = occ.groupBy("channel", sequence.minute_bucket("ts", 1).alias("_minute"), "emote").agg(
        F.count(F.lit(1)).alias("n")
    )
    minutes = per_emote.groupBy("channel", "_minute").agg(
        F.sum("n").alias("count"), F.min(F.struct(-F.col("n"), "emote")).getField("emote").alias("top_emote")
    )
    hour_before = Window.partitionBy("channel").orderBy("_minute").rangeBetween(-60, -1)
    return (
        minutes.withColumn("prior_hour", F.coalesce(F.sum("count").over(hour_before), F.lit(0)))
        .where((F.col("count") >= min_count) & (F.col("count") * 60 >= factor * F.col("prior_hour")))
        .select("channel", F.timestamp_seconds(F.col("_minute") * 60).alias("minute"), "count", "prior_hour", "top_emote")
    )


def emotes_together(occ: DataFrame) -> DataFrame:
    """Messages per pair of emotes they hold, ``emote_a`` before ``emote_b``: ``emote_a, emote_b, messages``.

    Rows with a null ``emote_b`` count the messages that hold ``emote_a`` at
    all. Pairs are made within a message, whose length is bounded.
    """
    held = occ.groupBy(*POSITION).agg(F.collect_set("emote").alias("emotes"))
    firsts = held.select("emotes", F.explode("emotes").alias("emote_a"))
    others = F.concat(F.array(F.lit(None).cast("string")), F.filter("emotes", lambda e: e > F.col("emote_a")))
    return (
        firsts.select("emote_a", F.explode(others).alias("emote_b"))
        .groupBy("emote_a", "emote_b")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# ----------------------------------------------------------------- stamping


def _stamps(ts: Column, keys: list[Column], random_ids: bool) -> tuple[Column, Column]:
    """The id and timestamp of an output row.

    By default the id is derived from the window and keys and the timestamp
    is the window start, so reruns write identical rows. ``random_ids`` stamps
    a random UUID and the wall clock instead, as rows were stamped before;
    such rows differ on every run and a retried write adds new ones.
    """
    if random_ids:
        return F.expr("uuid()"), F.current_timestamp()
    return ids.count_row_id(ts, *keys), ts


def stamp_channel_rows(
    counts: DataFrame, time_col: str = "window_start", random_ids: bool = False
) -> DataFrame:
    """Per-channel output rows: ``id, emote, channel, count, timestamp``."""
    row_id, stamp = _stamps(F.col(time_col), [F.col("channel"), F.col("emote")], random_ids)
    return counts.select(
        row_id.alias("id"),
        "emote",
        "channel",
        F.col("count").cast("bigint").alias("count"),
        stamp.alias("timestamp"),
    )


def stamp_total_rows(
    totals: DataFrame, time_col: str = "window_start", random_ids: bool = False
) -> DataFrame:
    """Overall output rows: ``id, emote, count, timestamp``."""
    row_id, stamp = _stamps(F.col(time_col), [F.col("emote")], random_ids)
    return totals.select(
        row_id.alias("id"),
        "emote",
        F.col("count").cast("bigint").alias("count"),
        stamp.alias("timestamp"),
    )
