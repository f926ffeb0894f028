"""Services that follow the directory and the chat feeds at once, without a restart.

Both tables come as one stream. A roster is in force until the next complete
crawl, so what happened before a crawl is settled when that crawl is known;
lines after the latest one wait for the next. A crawl may arrive in parts: it
is taken as complete when a later one begins. So it does not matter how the
input is cut into batches, nor whether a line comes before or after its crawl,
as long as crawls arrive in the order of time. ``finish`` settles all that
still waits, by what is known then, once the input has ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.functions import times
from chatstats.operators import chat, roster, sequence
from chatstats.session import materialize
from chatstats.sinks.tables import read_written
from chatstats.sinks.topic import publish_lines
from chatstats.sources.tables import DIRECTORY_PAGES, FEED_LINES
from chatstats.streaming.step_state import StepState

LINES = "line_id long, feed string, received_ts timestamp, line string"
PAGES = "snapshot_ts timestamp, page_no int, http_status int, body string"
ROSTERS = "snapshot_ts timestamp, channels array<string>"


def lines_and_pages(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """One stream of both tables; each row has either a ``line`` or a ``page``."""
    line = lines.select(F.struct(*FEED_LINES.names).alias("line"), F.lit(None).cast(DIRECTORY_PAGES).alias("page"))
    page = pages.select(F.lit(None).cast(FEED_LINES).alias("line"), F.struct(*DIRECTORY_PAGES.names).alias("page"))
    return line.union(page)


class RosterFollower:
    """The common part: keeps rosters and waiting lines under ``root``; ``settle`` does the service's work."""

    def __init__(self, spark: SparkSession, root: str, n: int = roster.ROSTER_SIZE):
        self.spark = spark
        self.root = root
        self.n = n
        self.state = StepState(spark, os.path.join(root, "_state"))

    def wanted(self, lines: DataFrame) -> DataFrame:
        """The lines that the service needs at all."""
        return lines

    def settle(self, lines: DataFrame, rosters: DataFrame, until: int, last: int | None, step: int, ended: bool) -> DataFrame:
        """Work on the time up to ``until``, the latest complete crawl, in microseconds.

        Returns the lines that have to wait for the next crawl.
        """
        raise NotImplementedError

    def rosters(self) -> DataFrame:
        """Every complete crawl with its roster."""
        return read_written(self.spark, os.path.join(self.root, "rosters", "*"), ROSTERS)

    def write_step(self, table: str, step: int, rows: DataFrame) -> None:
        """Add rows to a table that keeps those of every step; a repeated step puts its own in place again."""
        rows.write.mode("overwrite").parquet(os.path.join(self.root, table, str(step)))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where("line IS NOT NULL").select("line.*")
        self._step(2 * batch_id, lines, batch.where("page IS NOT NULL").select("page.*"), ended=False)

    def finish(self) -> None:
        """Settle what still waits. Call it when the input has ended and the stream has stopped."""
        last = self.state.last_step()
        if last is not None and last % 2 == 0:
            none = self.spark.createDataFrame([], LINES), self.spark.createDataFrame([], PAGES)
            self._step(last + 1, *none, ended=True)

    def _step(self, step: int, lines: DataFrame, pages: DataFrame, ended: bool) -> None:
        before = self.state.last_step(before=step)
        pages = materialize(self.state.read("pages", before, PAGES).unionByName(pages))
        newest = F.lit(None) if ended else F.lit(pages.agg(times.as_micros(F.max("snapshot_ts"))).first()[0])
        is_open = F.coalesce(times.as_micros("snapshot_ts") == newest, F.lit(False))
        complete = materialize(roster.parsed_pages(pages.where(~is_open)))
        channels = roster.top_channels(complete, self.n).groupBy("snapshot_ts").agg(F.collect_list("channel").alias("channels"))
        found = roster.kept_snapshots(complete).join(channels, "snapshot_ts", "left")
        none = F.array().cast("array<string>")
        self.write_step("rosters", step, found.select("snapshot_ts", F.coalesce("channels", none).alias("channels")))

        ends = self.rosters().agg(times.as_micros(F.max("snapshot_ts"))).first()[0]
        settled = self.state.read("settled", before, "until long").agg(F.max("until")).first()[0]
        waiting = self.state.read("lines", before, LINES).unionByName(self.wanted(lines))
        if ends is not None:
            waiting = self.settle(materialize(waiting), self.rosters(), ends, settled, step, ended)
        self.state.write("lines", step, waiting)
        self.state.write("pages", step, pages.where(is_open))
        self.state.write("settled", step, self.spark.range(1).select(F.lit(ends).cast("long").alias("until")))
        self.state.finish(step)

    def start(
        self, lines: DataFrame, pages: DataFrame, checkpoint: str, available_now: bool = False, interval: str = "10 seconds"
    ) -> StreamingQuery:
        writer = lines_and_pages(lines, pages).writeStream.foreachBatch(self.process_batch)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def terms(rosters: DataFrame) -> DataFrame:
    """Each channel of each roster with the time in which that roster is in force; the last one has no end."""
    bucket = sequence.day_bucket("snapshot_ts")
    following = sequence.min_after(rosters, [], ["snapshot_ts"], "snapshot_ts", bucket, "valid_to")
    return following.select(F.explode("channels").alias("channel"), F.col("snapshot_ts").alias("valid_from"), "valid_to")


class LiveForwarding(RosterFollower):
    """Publishes the chat of whichever channels are on the roster.

    ``sink`` goes to ``sinks.topic.publish_lines``. Without one, records are
    written to files under ``root``, each once; a Kafka topic may get the
    records of an interrupted batch again.
    """

    def __init__(self, spark: SparkSession, root: str, n: int = roster.ROSTER_SIZE, **sink: object):
        super().__init__(spark, root, n)
        self.sink = sink

    def wanted(self, lines: DataFrame) -> DataFrame:
        return chat.chat_lines(chat.drop_keepalives(lines))

    def settle(self, lines: DataFrame, rosters: DataFrame, until: int, last: int | None, step: int, ended: bool) -> DataFrame:
        is_settled = F.lit(True) if ended else F.col("received_ts") < times.micros_lit(until)
        decided = lines.where(is_settled)
        first = decided.agg(times.as_micros(F.min("received_ts"))).first()[0]
        in_force = terms(rosters).where(F.col("valid_to").isNull() | (times.as_micros("valid_to") > F.lit(first)))
        admitted = materialize(roster.with_stint(decided, materialize(in_force), "feed", "received_ts", "roster_ts"))
        self.write_step("forwarded", step, admitted)
        if self.sink:
            publish_lines(admitted, **self.sink)
        else:
            publish_lines(admitted, path=os.path.join(self.root, "topic", str(step)), mode="overwrite")
        return lines.where(~is_settled)

    def forwarded(self) -> DataFrame:
        """The lines published so far, each with the time of the roster that admitted it."""
        return read_written(self.spark, os.path.join(self.root, "forwarded", "*"), f"{LINES}, roster_ts timestamp")


HEARD = "channel string, since timestamp, reported boolean"
ALERTS = "channel string, gap_start timestamp, event string, event_ts timestamp"


class SilenceAlerts(RosterFollower):
    """Reports when the feed of a followed channel goes silent, and when the silence is over.

    Between crawls it remembers when each followed channel was last heard.
    Every crawl is a check, so an alert needs no further line of the feed.
    """

    def __init__(self, spark: SparkSession, root: str, n: int = roster.ROSTER_SIZE, gap_minutes: int = 10):
        super().__init__(spark, root, n)
        self.gap_minutes = gap_minutes

    def wanted(self, lines: DataFrame) -> DataFrame:
        return lines.select("line_id", "feed", "received_ts", F.lit(None).cast("string").alias("line"))

    def settle(self, lines: DataFrame, rosters: DataFrame, until: int, last: int | None, step: int, ended: bool) -> DataFrame:
        end, gap_micros = times.micros_lit(until), self.gap_minutes * 60_000_000
        recent = rosters if last is None else rosters.where(F.col("snapshot_ts") >= times.micros_lit(last))
        listed = recent.select("snapshot_ts", F.explode("channels").alias("channel"))
        stints = roster.roster_intervals(roster.roster_statuses(listed, recent.select("snapshot_ts")))
        known = self.state.read("heard", self.state.last_step(before=step), HEARD)
        goes_on = F.coalesce(times.as_micros("valid_from") == F.lit(last), F.lit(False))
        stints = materialize(
            stints.join(known, "channel", "left").select(
                "channel",
                F.when(goes_on, F.coalesce("since", "valid_from")).otherwise(F.col("valid_from")).alias("valid_from"),
                F.coalesce("valid_to", end).alias("valid_to"),
                F.col("valid_to").isNull().alias("followed"),
                (goes_on & F.coalesce("reported", F.lit(False))).alias("reported"),
            )
        )
        spells = materialize(roster.heard_spells(lines.where(F.col("received_ts") < end), stints, self.gap_minutes))
        found = roster.silences(spells, self.gap_minutes).join(stints, ["channel", "valid_from"])
        is_new = ~(F.col("reported") & (F.col("gap_start") == F.col("valid_from")))
        is_over = ~F.col("followed") | (F.col("gap_end") < end)
        events = F.array(
            F.when(is_new, F.struct(F.lit("silent").alias("event"), (F.col("gap_start") + F.make_interval(mins=F.lit(self.gap_minutes))).alias("event_ts"))),
            F.when(is_over, F.struct(F.lit("over").alias("event"), F.col("gap_end").alias("event_ts"))),
        )
        self.write_step("alerts", step, found.select("channel", "gap_start", F.inline(F.array_compact(events))))

        heard = spells.where(F.col("last") < end).groupBy("channel", "valid_from").agg(F.max("last").alias("since"))
        silent = F.unix_micros(end) - F.unix_micros("since") > gap_micros
        followed = stints.where("followed").join(heard, ["channel", "valid_from"], "left")
        since = F.coalesce("since", "valid_from")
        self.state.write("heard", step, followed.select("channel", since.alias("since"), F.coalesce(silent, F.lit(False)).alias("reported")))
        return lines.where(F.col("received_ts") >= end)

    def alerts(self) -> DataFrame:
        """The log: ``silent`` when a silence has lasted too long, ``over`` at its end."""
        return read_written(self.spark, os.path.join(self.root, "alerts", "*"), ALERTS)
