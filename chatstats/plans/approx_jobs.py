"""Approximate reports for very large topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatstats.operators import approx, counts
from chatstats.plans.counting import occurrences


def approx_top_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most used emotes from merged Misra-Gries summaries (error below 0.0005 N)."""
    return approx.frequent_emotes(occurrences(spark, data_dir), top=10)


def approx_emote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per emote and day from per-task partial counts merged by sum.

    The required error is relative for every key, rare ones included, which
    no fixed-size lossy sketch guarantees; so each task's summary is its
    exact ``(day, emote) -> count`` table (Spark's partial aggregation), whose
    size is bounded by the number of keys rather than by the input, and the
    merged counts have no error at all.
    """
    return counts.daily_totals(occurrences(spark, data_dir))
