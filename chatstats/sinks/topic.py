"""Publish chat lines as keyless topic records.

Records carry the line unchanged as UTF-8 bytes in ``value`` and a null
``key``, so the topic's partitioner spreads them evenly. The format is a
parameter: ``kafka`` with a ``topic`` and ``kafka.*`` options on a cluster
that has the connector, or a file format with the same two columns, which is
how the jobs run where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def as_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
    )


def kafka_sink_options(
    topic: str,
    bootstrap_servers: str | None = None,
    batch_size: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka sink for one topic; ``batch_size`` is the producer's batch size in bytes."""
    opts = {"topic": topic}
    if bootstrap_servers:
        opts["kafka.bootstrap.servers"] = bootstrap_servers
    if batch_size:
        opts["kafka.batch.size"] = str(batch_size)
    return {**opts, **(extra or {})}


def publish_lines(
    lines: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write each line once as a record (batch); ``mode`` is for files, which a rerun may replace."""
    if fmt == "kafka":
        as_records(lines).write.format("kafka").options(**kafka_sink_options(topic, extra=options)).save()
    else:
        as_records(lines).write.format(fmt).options(**(options or {})).mode(mode).save(path)


def publish_stream(
    lines: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> DataStreamWriter:
    """Streaming variant; the caller picks the trigger and starts it."""
    opts = kafka_sink_options(topic, extra=options) if fmt == "kafka" else dict(options or {})
    writer = (
        as_records(lines)
        .writeStream.format(fmt)
        .options(**opts)
        .option("checkpointLocation", checkpoint)
    )
    return writer if fmt == "kafka" else writer.option("path", path)
