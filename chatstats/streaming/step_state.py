"""What a stream remembers between its batches, as small tables that each batch replaces.

A service that works in ``foreachBatch`` reads what the last step left, adds
its batch and writes the outcome. Steps take turns in four places, so a batch
that fails half-way leaves the last outcome intact, and one that runs again
starts from the same place. Everything lies in the shared folder of the
service; nothing is held in executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.sinks.tables import read_written

PLACES = 4


class StepState:
    """Tables under ``root``, by step.

    Batch ``n`` of a query is step ``2 n``. Odd steps are for work between
    batches, such as closing the books once the input has ended.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: str, step: int) -> str:
        return os.path.join(self.root, table, str(step % PLACES))

    def last_step(self, before: int | None = None) -> int | None:
        """The latest finished step, of those before ``before``."""
        steps = read_written(self.spark, os.path.join(self.root, "steps", "*"), "step long")
        return steps.where(F.lit(True) if before is None else F.col("step") < before).agg(F.max("step")).first()[0]

    def read(self, table: str, step: int | None, schema: str) -> DataFrame:
        """What ``step`` left in ``table``; empty if there was no step yet."""
        if step is None:
            return self.spark.createDataFrame([], schema)
        return read_written(self.spark, self._path(table, step), schema)

    def write(self, table: str, step: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._path(table, step))

    def finish(self, step: int) -> None:
        """Make ``step`` the one that the next step starts from, once all its tables are written."""
        self.write("steps", step, self.spark.range(1).select(F.lit(step).cast("long").alias("step")))
