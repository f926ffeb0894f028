"""Bounded-error summaries of emote occurrences.

``frequent_emotes`` finds heavy hitters with Misra-Gries summaries, which
merge by summing (Agarwal et al., "Mergeable Summaries", PODS 2012). Each
task's summary is its table of counts cut at the (k+1)-th largest count:
every counter is lowered by that count and the ones left at zero or below go,
which leaves at most ``k`` counters per task. The cut is at most
``N_task / (k + 1)``, so after summing over tasks each merged counter
underestimates its emote's true count by at most ``N / (k + 1)``, where N is
the number of occurrences, and never overestimates.

All of it is Spark aggregation. The per-task counts are the map side of a
hash aggregate keyed by the task; the cut is a window over one task's
counters; the merge is a sum per emote. Only summaries, at most ``k`` rows per
task, reach the final step.

With ``k = 2000`` the error is below ``0.0005 N``. A top-10 drawn from the
merged counters therefore reports every count within ``0.001 N`` of the truth
and misses no emote whose true count beats the true tenth by more than
``0.002 N``: such an emote's estimate exceeds the estimates of all emotes
outside the true top ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_COUNTERS = 2000


def task_summaries(occ: DataFrame, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Per input task, at most ``k`` counters ``_task, emote, n`` after the Misra-Gries cut."""
    per_task = occ.groupBy(F.spark_partition_id().alias("_task"), "emote").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_task = Window.partitionBy("_task")
    ranked = per_task.withColumn(
        "_r", F.row_number().over(by_task.orderBy(F.desc("n"), F.asc("emote")))
    )
    cut = F.coalesce(F.max(F.when(F.col("_r") == k + 1, F.col("n"))).over(by_task), F.lit(0))
    return (
        ranked.withColumn("_cut", cut)
        .where(F.col("n") > F.col("_cut"))
        .select("_task", "emote", (F.col("n") - F.col("_cut")).alias("n"))
    )


def misra_gries(occ: DataFrame, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Merged per-emote counters, each within N/(k+1) below the true count."""
    return task_summaries(occ, k).groupBy("emote").agg(F.sum("n").cast("bigint").alias("count"))


def frequent_emotes(occ: DataFrame, top: int = 10, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """The ``top`` emotes by their merged counters (a top-k report)."""
    return misra_gries(occ, k).orderBy(F.desc("count"), F.asc("emote")).limit(top)
