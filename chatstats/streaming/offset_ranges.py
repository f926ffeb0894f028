"""Which offsets of the topic have been read, as unbroken ranges per partition.

The ranges are all that is remembered between batches, so the state grows with
the gaps and not with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.operators.sequence import merge_ranges
from chatstats.streaming.step_state import StepState

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first_offset long, last_offset long, rows long"
BUCKET_OFFSETS = 100_000


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets in ``records``, with the number of rows in each.

    Offsets are merged in buckets first, so a busy partition is spread over many tasks.
    """
    single = records.groupBy(*PARTITION, "offset").agg(F.count(F.lit(1)).alias("rows")).select(
        *PARTITION,
        F.col("offset").alias("first_offset"),
        F.col("offset").alias("last_offset"),
        "rows",
        F.floor(F.col("offset") / BUCKET_OFFSETS).alias("bucket"),
    )
    return merge_ranges(merge_ranges(single, [*PARTITION, "bucket"]).drop("bucket"), PARTITION)


def unread(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose topic position lies in none of the ranges.

    There are few ranges unless many records are missing, so a row is compared
    with those of its partition.
    """
    seen = ranges.select(*[F.col(name).alias(f"_{name}") for name in PARTITION], "first_offset", "last_offset")
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return rows.join(seen, same & F.col("offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")


class OffsetAudit:
    """Keeps the ranges of all offsets that a stream of topic records has delivered."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = StepState(spark, root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        known = self.state.read("ranges", self.state.last_step(before=step), RANGES)
        self.state.write("ranges", step, merge_ranges(known.unionByName(offset_ranges(batch)), PARTITION))
        self.state.finish(step)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
        positions = records.select(*PARTITION, "offset")
        writer = positions.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def ranges(self) -> DataFrame:
        """``topic, partition, first_offset, last_offset, repeats``; what lies between two ranges was not read."""
        found = self.state.read("ranges", self.state.last_step(), RANGES)
        repeats = F.col("rows") - (F.col("last_offset") - F.col("first_offset") + 1)
        return found.select(*PARTITION, "first_offset", "last_offset", repeats.alias("repeats"))
