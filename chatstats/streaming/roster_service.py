"""Incremental upkeep of the roster tables, in batch or from a stream of crawls.

The store under ``root`` holds two tables:

* ``rosters``   - ``snapshot_ts, channel, position`` per kept snapshot;
* ``snapshots`` - the kept snapshot times whose rosters are complete.

Statuses (started / kept / stopped) follow from these and are worked out when
they are read, so a crawl that arrives late changes those of the crawl after
it as well, and any batching gives the same tables as a rebuild. Each
increment processes the kept snapshots that the store lacks. Its rows go to
their own partition, and its snapshot times are written last: rosters of an
increment that died half-way are not read, and a rerun redoes them. Each
crawl's pages must arrive together (one file per crawl on a stream).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstats.functions import times
from chatstats.operators import roster
from chatstats.session import materialize
from chatstats.sinks.tables import read_written
from chatstats.sources.tables import DIRECTORY_PAGES


SCHEMAS = {
    "rosters": "snapshot_ts timestamp, channel string, position int, increment long",
    "snapshots": "snapshot_ts timestamp, increment long",
}


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_written(spark, os.path.join(root, table), SCHEMAS[table])


def _write_increment(df: DataFrame, path: str, increment: int) -> None:
    (
        df.withColumn("increment", F.lit(increment))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("increment")
        .parquet(path)
    )


def refresh_roster(spark: SparkSession, pages: DataFrame, root: str, n: int = roster.ROSTER_SIZE) -> int:
    """Process the snapshots in ``pages`` that the store lacks; return how many were kept."""
    pages = materialize(roster.parsed_pages(pages))
    known = _stored(spark, root, "snapshots").select("snapshot_ts")
    new_snaps = materialize(roster.kept_snapshots(pages).join(known, "snapshot_ts", "left_anti"))
    first, count = new_snaps.agg(times.as_micros(F.min("snapshot_ts")), F.count(F.lit(1))).first()
    if not count:
        return 0
    new_rosters = roster.top_channels(pages.join(new_snaps, "snapshot_ts", "left_semi"), n)
    _write_increment(
        new_rosters.select("snapshot_ts", "channel", F.col("rank").cast("int").alias("position")),
        os.path.join(root, "rosters"),
        first,
    )
    _write_increment(new_snaps, os.path.join(root, "snapshots"), first)
    return count


def read_store(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``snapshots``, ``rosters`` or ``statuses`` of the store."""
    snapshots = _stored(spark, root, "snapshots")
    if table == "snapshots":
        return snapshots.drop("increment")
    rosters = _stored(spark, root, "rosters").join(snapshots, ["snapshot_ts", "increment"], "left_semi")
    if table == "rosters":
        return rosters.select("snapshot_ts", "channel", "position")
    return roster.roster_statuses(rosters, snapshots.drop("increment"))


def start_roster_stream(
    spark: SparkSession,
    pages_path: str,
    root: str,
    checkpoint: str,
    n: int = roster.ROSTER_SIZE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the roster store current from crawl files arriving under ``pages_path``."""
    reader = spark.readStream.schema(DIRECTORY_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(pages_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_roster(batch.sparkSession, batch, root, n)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
