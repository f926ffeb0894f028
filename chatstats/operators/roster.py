"""Directory crawls to channel rosters, and the roster gate for chat.

A directory snapshot is one crawl: several pages sharing ``snapshot_ts``,
each listing live channels in descending viewer order. A snapshot is kept
only when every page has status 200 and a parsable ``data`` array; one failed
page drops the whole crawl, as a failed fetch leaves the previous roster in
force. A kept snapshot with no entries is valid and empties the roster.

Display names become channel logins by lower-casing and removing U+0020. The
roster of a kept snapshot is its first ``n`` distinct channels in listing
order ``(page_no, index in data)``.

"Previous" always means the preceding kept snapshot, found with an ordered
scan over snapshot times (``sequence``), never the channel's own last row, so
a channel that leaves and comes back starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstats.functions import text
from chatstats.functions.json_schemas import DIRECTORY_BODY, DIRECTORY_BODY_TEXTS, elements
from chatstats.operators import sequence
from chatstats.operators.counts import top_k

ROSTER_SIZE = 10

# Largest stint table, in (stint, hour) rows, joined by broadcast; past it
# the gate shuffles both sides on (channel, hour).
BROADCAST_MAX_STINTS = 1_000_000


PARSED_COLUMNS = ["snapshot_ts", "page_no", "http_status", "data", "cursor", "ok"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``ok`` (usable) and the parsed ``data`` / ``cursor``.

    Pages parsed already (as a job materialises them once, to read them in
    several branches) pass through unchanged, so every operator here takes
    raw or parsed pages.
    """
    if set(PARSED_COLUMNS) <= set(pages.columns):
        return pages
    j = F.from_json("body", DIRECTORY_BODY)
    # Only where an element has a wrong type does the first parse find no list.
    one_by_one = elements(F.from_json("body", DIRECTORY_BODY_TEXTS)["data"], "user_name string, viewer_count long")
    return pages.select(
        "snapshot_ts",
        "page_no",
        "http_status",
        F.coalesce(j.getField("data"), one_by_one).alias("data"),
        j.getField("pagination").getField("cursor").alias("cursor"),
    ).withColumn("ok", (F.col("http_status") == 200) & F.col("data").isNotNull())


def directory_entries(pages: DataFrame) -> DataFrame:
    """One row per named entry of every usable page, at its index in ``data``."""
    return (
        parsed_pages(pages)
        .where("ok")
        .select(
            "snapshot_ts",
            "page_no",
            "cursor",
            F.posexplode("data").alias("pos", "e"),
        )
        .select(
            "snapshot_ts",
            "page_no",
            F.col("pos").cast("int").alias("pos"),
            F.col("e.user_name").alias("user_name"),
            F.col("e.viewer_count").alias("viewer_count"),
            "cursor",
        )
        .where(F.col("user_name").isNotNull())
    )


def normalize_channels(entries: DataFrame) -> DataFrame:
    return entries.withColumn("channel", text.normalize_channel(F.col("user_name")))


def snapshot_health(pages: DataFrame) -> DataFrame:
    """Per snapshot: page rows and failed pages."""
    return parsed_pages(pages).groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("ok")).alias("failed"),
    )


def failed_snapshots(pages: DataFrame) -> DataFrame:
    return snapshot_health(pages).where(F.col("failed") > 0)


def kept_snapshots(pages: DataFrame) -> DataFrame:
    """Times of snapshots whose every page is usable."""
    return snapshot_health(pages).where(F.col("failed") == 0).select("snapshot_ts")


def kept_entries(pages: DataFrame) -> DataFrame:
    """Named entries of kept snapshots, with their channel login."""
    entries = normalize_channels(directory_entries(pages))
    return entries.join(kept_snapshots(pages), "snapshot_ts", "left_semi")


def distinct_channels(pages: DataFrame) -> DataFrame:
    """Per kept snapshot, each channel once at its first listing position."""
    first = (
        kept_entries(pages)
        .groupBy("snapshot_ts", "channel")
        .agg(F.min(F.struct("page_no", "pos")).alias("first"))
    )
    return first.select(
        "snapshot_ts", "channel", F.col("first.page_no").alias("page_no"), F.col("first.pos").alias("pos")
    )


def top_channels(pages: DataFrame, n: int = ROSTER_SIZE) -> DataFrame:
    """The roster: first ``n`` distinct channels of each kept snapshot, ranked."""
    ranked = top_k(distinct_channels(pages), ["snapshot_ts"], [F.col("page_no"), F.col("pos")], n)
    return ranked.select("snapshot_ts", "channel", F.col("rank").cast("int").alias("rank"))


def viewer_top(pages: DataFrame, n: int = ROSTER_SIZE) -> DataFrame:
    """Top ``n`` channels per kept snapshot by viewer count (ties by channel)."""
    best = (
        kept_entries(pages)
        .where(F.col("viewer_count").isNotNull())
        .groupBy("snapshot_ts", "channel")
        .agg(F.max("viewer_count").alias("viewer_count"))
    )
    ranked = top_k(best, ["snapshot_ts"], [F.desc("viewer_count"), F.asc("channel")], n)
    return ranked.select(
        "snapshot_ts", "channel", "viewer_count", F.col("rank").cast("int").alias("rank")
    )


def name_collisions(pages: DataFrame) -> DataFrame:
    """Channels to which two or more distinct display names normalise in one snapshot."""
    names = (
        kept_entries(pages)
        .groupBy("snapshot_ts", "channel")
        .agg(F.array_sort(F.collect_set("user_name")).alias("names"))
    )
    return names.where(F.size("names") >= 2)


def previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each kept snapshot with the time of the preceding kept one (``prev_ts``)."""
    return sequence.max_before(
        snapshots.select("snapshot_ts"),
        [],
        ["snapshot_ts"],
        "snapshot_ts",
        sequence.day_bucket("snapshot_ts"),
        "prev_ts",
    )


def roster_statuses(rosters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``started`` / ``kept`` / ``stopped`` per kept snapshot against the previous roster.

    ``rosters`` has ``snapshot_ts, channel``; ``snapshots`` lists every kept
    snapshot, including empty ones, which stop all channels.
    """
    links = previous_snapshots(snapshots).where(F.col("prev_ts").isNotNull())
    cur = rosters.select("snapshot_ts", "channel", F.lit(True).alias("in_cur"))
    prev = (
        rosters.select(F.col("snapshot_ts").alias("prev_ts"), "channel")
        .join(links, "prev_ts")
        .select("snapshot_ts", "channel", F.lit(True).alias("in_prev"))
    )
    status = (
        F.when(F.col("in_prev").isNull(), F.lit("started"))
        .when(F.col("in_cur").isNull(), F.lit("stopped"))
        .otherwise(F.lit("kept"))
    )
    return cur.join(prev, ["snapshot_ts", "channel"], "full").select(
        "snapshot_ts", "channel", status.alias("status")
    )


def roster_intervals(statuses: DataFrame) -> DataFrame:
    """Stints: from the snapshot a channel started to the one it stopped (null if still on).

    Per channel, starts and stops alternate, so each start's end is the next
    status event. The scan is bucketed by day so a channel that is always on
    the roster does not serialise its history in one task.
    """
    events = statuses.where(F.col("status") != "kept").select(
        "channel", "snapshot_ts", "status", F.struct("snapshot_ts", "status").alias("_ev")
    )
    nexts = sequence.min_after(
        events, ["channel"], ["snapshot_ts"], "_ev", sequence.day_bucket("snapshot_ts"), "_next"
    )
    return nexts.where(F.col("status") == "started").select(
        "channel",
        F.col("snapshot_ts").alias("valid_from"),
        F.col("_next.snapshot_ts").alias("valid_to"),
    )


def roster_churn(statuses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per kept snapshot: channels started, kept and stopped (0 when none)."""
    tallies = statuses.groupBy("snapshot_ts").agg(
        F.count_if(F.col("status") == "started").alias("started"),
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "stopped").alias("stopped"),
    )
    return snapshots.select("snapshot_ts").join(tallies, "snapshot_ts", "left").select(
        "snapshot_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("started", "kept", "stopped")],
    )


def stint_hours(intervals: DataFrame, last_hour: int) -> DataFrame:
    """One row per stint and hour it covers: ``_ch, _h, valid_from, valid_to, _hit``.

    Open stints (null ``valid_to``) are spread up to ``last_hour``, the hour of
    the latest roster change; messages after it probe that hour instead (see
    ``admit``), where every open stint is present.
    """
    stints = intervals.where(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    )
    return stints.select(
        F.col("channel").alias("_ch"),
        F.explode(sequence.covered_hours("valid_from", "valid_to", last_hour)).alias("_h"),
        "valid_from",
        "valid_to",
        F.lit(True).alias("_hit"),
    )


def admit(
    messages: DataFrame,
    intervals: DataFrame,
    channel_col: str = "channel",
    ts_col: str = "ts",
) -> DataFrame:
    """Rows of ``messages`` whose channel was on the roster at their time.

    Intervals are half-open ``[valid_from, valid_to)``; a null ``valid_to``
    means still in force. ``intervals`` should be materialised (it is read
    three times: two scalar aggregates and the join).

    Each stint is keyed by ``(channel, hour)`` for every hour it covers, and a
    message probes ``(channel, min(its hour, last_hour))``: a message after
    the last roster change can only fall in an open stint, and every open
    stint is keyed at ``last_hour``. So the messages are read once, in one
    semi-join whose key has about one stint per probe. The stint table grows
    with the roster history, not with chat volume; it is broadcast when its
    counted size allows, else both sides are shuffled on ``(channel, hour)``,
    which splits a hot channel by hour (and adaptive execution splits skewed
    partitions further).
    """
    keyed = _keyed_stints(messages, intervals, channel_col, ts_col)
    if keyed is None:
        return messages.where(F.lit(False))
    probe, side, cond = keyed
    return probe.join(side, cond, "left_semi").drop("_h")


def _keyed_stints(messages: DataFrame, intervals: DataFrame, channel_col: str, ts_col: str):
    """Probe side, stint side (broadcast if small) and join condition, or None without stints."""
    last_hour = sequence.last_change_hour(intervals)
    if last_hour is None:
        return None
    keyed_stints = stint_hours(intervals, last_hour)
    size = keyed_stints.count()
    side = F.broadcast(keyed_stints) if size <= BROADCAST_MAX_STINTS else keyed_stints
    probe = messages.withColumn("_h", F.least(sequence.hour_index(ts_col), F.lit(last_hour)))
    cond = (
        (probe[channel_col] == side["_ch"])
        & (probe["_h"] == side["_h"])
        & (probe[ts_col] >= side["valid_from"])
        & (side["valid_to"].isNull() | (probe[ts_col] < side["valid_to"]))
    )
    return probe, side, cond


def with_stint(messages: DataFrame, intervals: DataFrame, channel_col: str, ts_col: str, out: str) -> DataFrame:
    """Rows of ``messages`` admitted by an interval, with its ``valid_from`` as ``out`` (see ``admit``)."""
    keyed = _keyed_stints(messages, intervals, channel_col, ts_col)
    if keyed is None:
        return messages.where(F.lit(False)).withColumn(out, F.lit(None).cast("timestamp"))
    probe, side, cond = keyed
    return probe.join(side, cond).select(*messages.columns, F.col("valid_from").alias(out))


def heard_spells(lines: DataFrame, stints: DataFrame, gap_minutes: int) -> DataFrame:
    """When each stint's feed was heard: ``channel, valid_from, first, last``, with both ends of the stint.

    ``lines`` has ``feed, received_ts``; ``stints`` has ``channel, valid_from,
    valid_to``, none of them open. Lines less than ``gap_minutes`` apart cannot
    enclose a longer silence, so each stint's lines are reduced to the earliest
    and latest of every such time.
    """
    ends = stints.select("channel", "valid_from", F.explode(F.array("valid_from", "valid_to")).alias("first"))
    heard = ends.withColumn("last", F.col("first"))
    keyed = _keyed_stints(lines, stints, "feed", "received_ts")
    if keyed is None:
        return heard
    probe, side, cond = keyed
    spells = (
        probe.join(side, cond)
        .groupBy("_ch", "valid_from", sequence.minute_bucket("received_ts", gap_minutes))
        .agg(F.min("received_ts").alias("first"), F.max("received_ts").alias("last"))
    )
    return heard.union(spells.select("_ch", "valid_from", "first", "last"))


def silences(spells: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans of more than ``gap_minutes`` between successive spells: ``channel, valid_from, gap_start, gap_end``."""
    in_order = Window.partitionBy("channel", "valid_from").orderBy("first", "last")
    spans = spells.select(
        "channel", "valid_from", F.col("last").alias("gap_start"), F.lead("first").over(in_order).alias("gap_end")
    )
    return spans.where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > gap_minutes * 60_000_000)


def quiet_spans(lines: DataFrame, stints: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans of more than ``gap_minutes`` of a stint in which the channel's feed had no line.

    Returns ``channel, gap_start, gap_end``; see ``heard_spells`` for the input.
    """
    return silences(heard_spells(lines, stints, gap_minutes), gap_minutes).drop("valid_from")


def mark_admitted(
    messages: DataFrame,
    intervals: DataFrame,
    channel_col: str = "channel",
    ts_col: str = "ts",
    out: str = "on_roster",
) -> DataFrame:
    """All rows of ``messages`` with a boolean ``out``: was the channel on the roster then.

    The same keyed join as ``admit``, as a left join: one channel's stints
    never overlap (starts and stops alternate), so a message matches at most
    one stint-hour row and no row is repeated.
    """
    keyed = _keyed_stints(messages, intervals, channel_col, ts_col)
    if keyed is None:
        return messages.withColumn(out, F.lit(False))
    probe, side, cond = keyed
    joined = probe.join(side, cond, "left")
    return joined.select(
        *[probe[c] for c in messages.columns], F.coalesce(side["_hit"], F.lit(False)).alias(out)
    )
