"""Jobs over the stored count history of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import history
from chatstats.sources import tables

CHANNEL_DAILY_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, channel, emote,
       sum("count")::BIGINT AS "count", count(*)::BIGINT AS rows
FROM channel_emote_history GROUP BY ALL
"""

TOTAL_DAILY_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, emote,
       sum("count")::BIGINT AS "count", count(*)::BIGINT AS rows
FROM emote_total_history GROUP BY ALL
"""

DAILY_RECONCILIATION_SQL = """
WITH ch AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, emote, sum("count") AS channel_sum
            FROM channel_emote_history GROUP BY ALL),
     tot AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, emote, sum("count") AS total_sum
             FROM emote_total_history GROUP BY ALL)
SELECT day, emote, coalesce(channel_sum, 0)::BIGINT AS channel_sum,
       coalesce(total_sum, 0)::BIGINT AS total_sum,
       (coalesce(total_sum, 0) - coalesce(channel_sum, 0))::BIGINT AS diff
FROM ch FULL OUTER JOIN tot USING (day, emote)
"""


def history_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-channel counts summed per day, channel and emote."""
    return history.daily_channel_rollup(tables.channel_emote_history(spark, data_dir))


def history_total_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored overall counts summed per day and emote."""
    return history.daily_total_rollup(tables.emote_total_history(spark, data_dir))


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals against summed stored channel counts, per day and emote."""
    return history.reconcile(
        tables.channel_emote_history(spark, data_dir), tables.emote_total_history(spark, data_dir)
    )


def history_retry_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored tables without the rows retried batches wrote twice.

    Returns the kept rows of both tables in one frame, tagged by ``table``
    (``channel`` or ``total``; ``channel`` is null for overall rows).
    """
    ch = history.drop_retried(tables.channel_emote_history(spark, data_dir), ["emote", "channel"])
    tot = history.drop_retried(tables.emote_total_history(spark, data_dir), ["emote"])
    cols = ["id", "emote", "channel", F.col("count").cast("bigint").alias("count"), "timestamp"]
    return (
        ch.select(F.lit("channel").alias("table"), *cols)
        .unionByName(
            tot.withColumn("channel", F.lit(None).cast("string")).select(
                F.lit("total").alias("table"), *cols
            )
        )
    )
