"""Writers for the count tables and other materialised outputs.

The count tables are keyed by a deterministic id (``functions.ids``), so a
rerun, a replayed stream batch or an overlapping input writes rows that are
already present. ``append_new_rows`` appends only ids the table lacks, which
makes appends idempotent without a table format that supports MERGE. Files
are only ever added, never rewritten, so readers see a consistent table and
an executor lost mid-write leaves no partial rows behind (Spark commits each
write job atomically).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chatstats.functions import times
from chatstats.session import materialize

CHANNEL_COUNTS_TABLE = "channel_emote_occurrences"
TOTAL_COUNTS_TABLE = "emote_occurrences"
HOUR_MICROS = 3_600_000_000


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path`` with its known schema; empty if no row was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def time_span(df: DataFrame, column: str) -> tuple[int, int] | None:
    """The earliest and latest value of a timestamp column in microseconds; None without any."""
    first, last = df.agg(times.as_micros(F.min(column)), times.as_micros(F.max(column))).first()
    return None if first is None else (first, last)


def replace_hours(spark: SparkSession, rows: DataFrame, path: str, span: tuple[int, int] | None) -> DataFrame:
    """Write whole hours of count rows, in place of what the table has of these hours.

    ``span`` is the recounted time (see ``time_span``), whose every hour is
    replaced: counts that have grown since, and hours in which nothing counts
    any more, do not linger. Returns the table.
    """
    hours = [micros // HOUR_MICROS for micros in span] if span else [0, -1]
    # A row without values stands for every hour, so that hours without counts are replaced too.
    marks = spark.range(hours[0], hours[1] + 1).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema], F.col("id").alias("hour")
    )
    (
        rows.select("*", F.floor(F.unix_micros("timestamp") / HOUR_MICROS).alias("hour"))
        .unionByName(marks)
        .repartition("hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(path)
    )
    return read_written(spark, path, rows.schema).select(*rows.columns).where("id IS NOT NULL")


def append_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: str = "id",
    fmt: str = "parquet",
    time_col: str | None = "timestamp",
) -> DataFrame:
    """Append rows whose ``key`` is not yet in the table at ``path``; return the table.

    ``key`` must be unique among ``rows``; count rows are, being aggregates.

    Appending never deletes files, so reading the table while appending to it
    is safe. The count tables' ids are derived from the row's window, so a
    new row can only collide with stored rows of the same ``time_col``: the
    new rows are materialised once, their time bounds read, and only stored
    rows inside those bounds (a filter that reaches the scan, so Parquet
    statistics skip older files) take part in the anti-join, on
    ``(time_col, key)``. Without a ``time_col`` every stored key is checked.
    """
    existing = read_if_exists(spark, path, fmt)
    fresh = rows
    if existing is not None:
        bounded = time_col is not None and time_col in rows.columns and time_col in existing.columns
        if bounded:
            fresh = materialize(fresh)
            lo, hi = fresh.agg(
                times.as_micros(F.min(time_col)), times.as_micros(F.max(time_col))
            ).first()
            if lo is None:
                stored = existing.select(time_col, key).where(F.lit(False))
            else:
                stored = existing.select(time_col, key).where(
                    F.col(time_col).between(times.micros_lit(lo), times.micros_lit(hi))
                )
            fresh = fresh.join(stored, [time_col, key], "left_anti")
        else:
            fresh = fresh.join(existing.select(key), key, "left_anti")
    # Joins on named keys put the keys first; every file keeps the rows' order.
    write_parquet(fresh.select(*rows.columns), path, mode="append", fmt=fmt)
    return spark.read.format(fmt).load(path)


CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(
    keyspace: str,
    table: str,
    host: str | None = None,
    username: str | None = None,
    password: str | None = None,
) -> dict[str, str]:
    """Writer options of the Cassandra connector for one count table."""
    opts = {"keyspace": keyspace, "table": table}
    if host:
        opts["spark.cassandra.connection.host"] = host
    if username:
        opts["spark.cassandra.auth.username"] = username
    if password:
        opts["spark.cassandra.auth.password"] = password
    return opts


def upsert_into_store(rows: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append count rows to a keyed store (such as Cassandra) that upserts by ``id``.

    The store replaces a row with the same primary key, so with stable ids a
    rerun or a replayed batch rewrites identical rows and adds none; no
    anti-join against the stored table is needed. The rows must be whole
    window counts (as the batch jobs produce) or carry the batch in their id (as
    those of ``streaming.count_store``); other parts of one window's count
    would share an id and overwrite each other.
    """
    rows.write.format(fmt).options(**options).mode("append").save()


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table's contents (used by full rebuilds)."""
    write_parquet(df, path, mode="overwrite", fmt=fmt)
