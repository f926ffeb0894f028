"""How many different people use each emote, from summaries that can be merged.

A summary is a HyperLogLog sketch of names. Sketches of hours merge into those
of days or weeks without counting anyone twice, and repeated records change
nothing, so none of this needs deduplicated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstats.functions import text, times
from chatstats.operators import chat
from chatstats.operators.catalog import Dictionary

SKETCH_BITS = 14  # 16,384 registers: a standard error of 0.8%, and at most 16 kB a sketch


def emote_senders(records: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``ts, sender, emote`` for every emote in a message; unnamed senders are left out."""
    messages = chat.parsed_messages(records, with_sender=True).where("sender IS NOT NULL")
    words = messages.select("ts", "sender", F.explode(F.array_distinct(text.message_words(F.col("message")))).alias("word"))
    return dictionary.keep_matches(words).withColumnRenamed("word", "emote")


def hourly_sketches(used: DataFrame) -> DataFrame:
    """One sketch of senders per hour and emote: ``hour, emote, senders``."""
    return used.groupBy(times.utc_hour("ts").alias("hour"), "emote").agg(
        F.hll_sketch_agg("sender", SKETCH_BITS).alias("senders")
    )


def estimated_chatters(sketches: DataFrame, span: Column) -> DataFrame:
    """Different senders per ``span`` of time (an expression over ``hour``) and emote, as ``chatters``."""
    merged = sketches.groupBy(span, "emote").agg(F.hll_union_agg("senders").alias("senders"))
    return merged.withColumn("chatters", F.hll_sketch_estimate("senders").cast("double")).drop("senders")


def week_start(hour: str = "hour") -> Column:
    """The Monday of a time's week in UTC."""
    day = times.utc_day(hour)
    return F.date_sub(day, F.weekday(day))
