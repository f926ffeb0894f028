"""The counting service with stored count tables that grow by every batch.

Each batch adds a row per channel and emote to the per-channel table and one
per emote to the overall table, beside the rows that are there already. A
row's id is made from its batch and keys, and a batch's rows lie in a
partition of their own, so a replayed batch puts its rows in place again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.functions.ids import uuid_from_md5
from chatstats.operators import counts
from chatstats.operators.catalog import Dictionary
from chatstats.sinks.tables import CHANNEL_COUNTS_TABLE, TOTAL_COUNTS_TABLE, read_written
from chatstats.streaming.counting_service import CountingService, write_batch_partition

EARLIER_ROWS = -1  # the batch number of rows that were stored before the service

ROWS = {
    CHANNEL_COUNTS_TABLE: "id string, emote string, channel string, count long, timestamp timestamp",
    TOTAL_COUNTS_TABLE: "id string, emote string, count long, timestamp timestamp",
}


class CountStore(CountingService):
    """Appends each batch's counts to the tables under ``root``.

    ``write`` takes rows, table name and batch number; pass one that calls
    ``sinks.tables.upsert_into_store`` to write to a keyed store instead.
    """

    def __init__(
        self, dictionary: Dictionary, root: str, write: Callable[[DataFrame, str, int], None] | None = None
    ):
        super().__init__(dictionary, root)
        self.write = write or self.write_partition

    def write_partition(self, rows: DataFrame, table: str, batch_id: int) -> None:
        write_batch_partition(rows, os.path.join(self.root, table), batch_id)

    def add_earlier_rows(self, table: str, rows: DataFrame) -> None:
        """Start ``table`` with ``rows``; they stay unchanged, and adding them again has no effect."""
        columns = [name for name in rows.columns if name != "count"]
        self.write(rows.select(*columns, F.col("count").cast("long").alias("count")), table, EARLIER_ROWS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        def row_id(*keys: str) -> Column:
            return uuid_from_md5(F.concat_ws(" ", F.lit(str(batch_id)), *keys)).alias("id")

        per_channel = counts.channel_totals(batch).persist()
        try:
            now = F.current_timestamp().alias("timestamp")
            rows = per_channel.select(row_id("channel", "emote"), "emote", "channel", "count", now)
            self.write(rows, CHANNEL_COUNTS_TABLE, batch_id)
            totals = per_channel.groupBy("emote").agg(F.sum("count").alias("count"))
            self.write(totals.select(row_id("emote"), "emote", "count", now), TOTAL_COUNTS_TABLE, batch_id)
        finally:
            per_channel.unpersist()


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of a table that ``CountStore`` keeps under ``root``."""
    return read_written(spark, os.path.join(root, table), ROWS[table])
