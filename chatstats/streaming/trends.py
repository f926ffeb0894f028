"""Recent use of each emote against its usual use, kept up to date from a stream.

Every occurrence has a weight that halves with its age. Weights at one time
turn into those at a later time by one factor, so a sum per emote and half-life
is all that is remembered, beside the ranges of offsets already counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.functions import times
from chatstats.operators import counts
from chatstats.operators.catalog import Dictionary
from chatstats.operators.sequence import merge_ranges
from chatstats.streaming.offset_ranges import PARTITION, RANGES, offset_ranges, unread
from chatstats.streaming.step_state import StepState

DAY_MICROS = 86_400_000_000
WEIGHTS = "emote string, recent double, usual double"


class TrendingEmotes:
    """Sums of decaying weights per emote; half-lives are in days."""

    def __init__(self, spark: SparkSession, dictionary: Dictionary, root: str, recent_days: float = 1, usual_days: float = 7):
        self.state = StepState(spark, root)
        self.dictionary = dictionary
        self.half_lives = {"recent": recent_days, "usual": usual_days}

    def _decay(self, age: Column, name: str) -> Column:
        return F.pow(F.lit(0.5), age / (self.half_lives[name] * DAY_MICROS))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        before = self.state.last_step(before=step)
        known = self.state.read("ranges", before, RANGES)
        weights = self.state.read("weights", before, WEIGHTS)
        then = self.state.read("times", before, "latest long").agg(F.max("latest")).first()[0]
        newest = batch.agg(times.as_micros(F.max("timestamp"))).first()[0]
        now = max(time for time in (then, newest, 0) if time is not None)

        occurrences = unread(counts.emote_occurrences(batch, self.dictionary), known)
        age = F.lit(now) - times.as_micros("ts")
        added = occurrences.select("emote", *[self._decay(age, name).alias(name) for name in self.half_lives])
        earlier = F.lit(now - (then or now))
        aged = weights.select("emote", *[(F.col(name) * self._decay(earlier, name)).alias(name) for name in self.half_lives])
        sums = aged.unionByName(added).groupBy("emote").agg(*[F.sum(name).alias(name) for name in self.half_lives])
        self.state.write("weights", step, sums)
        self.state.write("ranges", step, merge_ranges(known.unionByName(offset_ranges(batch)), PARTITION))
        self.state.write("times", step, self.state.spark.range(1).select(F.lit(now).alias("latest")))
        self.state.finish(step)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def trends(self, min_recent: float = 0.001) -> DataFrame:
        """``emote, recent, usual, trend``; a trend above 1 means that an emote is rising."""
        weights = self.state.read("weights", self.state.last_step(), WEIGHTS).where(F.col("recent") >= min_recent)
        ratio = self.half_lives["usual"] / self.half_lives["recent"]
        return weights.withColumn("trend", F.lit(ratio) * F.col("recent") / F.col("usual"))
