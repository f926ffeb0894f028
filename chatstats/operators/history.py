"""Operators over the stored per-batch count tables.

Older batches were written every ten seconds with a random id and the wall
clock. A retried batch wrote its rows again a few seconds later under new
ids; such a repeat has the same emote, channel and count as a row written
shortly before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.functions import times

from chatstats.operators import sequence

# A repeat arrives within a few seconds; genuine rows of the same key are at
# least one batch interval (ten seconds) apart.
RETRY_WINDOW_US = 5 * 1_000_000


def daily_channel_rollup(history: DataFrame) -> DataFrame:
    return history.groupBy(times.utc_day("timestamp").alias("day"), "channel", "emote").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("rows")
    )


def daily_total_rollup(history: DataFrame) -> DataFrame:
    return history.groupBy(times.utc_day("timestamp").alias("day"), "emote").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("rows")
    )


def reconcile(channel_history: DataFrame, total_history: DataFrame) -> DataFrame:
    """Per day and emote: stored totals against the sum of stored channel counts."""
    ch = channel_history.groupBy(times.utc_day("timestamp").alias("day"), "emote").agg(
        F.sum("count").cast("bigint").alias("channel_sum")
    )
    tot = total_history.groupBy(times.utc_day("timestamp").alias("day"), "emote").agg(
        F.sum("count").cast("bigint").alias("total_sum")
    )
    joined = ch.join(tot, ["day", "emote"], "full")
    cs = F.coalesce("channel_sum", F.lit(0)).cast("bigint")
    ts = F.coalesce("total_sum", F.lit(0)).cast("bigint")
    return joined.select("day", "emote", cs.alias("channel_sum"), ts.alias("total_sum"), (ts - cs).alias("diff"))


def drop_retried(history: DataFrame, keys: Sequence[str], window_us: int = RETRY_WINDOW_US) -> DataFrame:
    """Remove rows repeating a row of the same key and count written within the window before.

    The previous write of a key comes from one ordered pass over time buckets
    (``sequence.previous_within``), so a key written very often is still
    spread over many tasks and the table is shuffled once.
    """
    scanned = sequence.previous_within(
        history, [*keys, "count"], ["timestamp", "id"], "timestamp", window_us, "_prev"
    )
    return scanned.where(F.col("_prev").isNull()).drop("_prev")
