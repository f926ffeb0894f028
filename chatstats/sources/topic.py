"""The chat topic as a stream.

With the Kafka connector on the classpath, ``fmt="kafka"`` subscribes to the
topic from the earliest offset; the connector fixes the record schema. Any
other format reads files holding the same columns (``key, value, topic,
partition, offset, timestamp, timestampType``) with that schema given
explicitly, which is how stored topic dumps are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatstats.sources.tables import TOPIC_RECORDS


def kafka_source_options(
    topic: str,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka source for one topic.

    ``max_offsets_per_trigger`` caps the records one micro-batch takes, which
    bounds batch size when the service falls behind. ``extra`` passes other
    connector settings (``kafka.*`` client options among them) unchanged.
    """
    opts = {"subscribe": topic, "startingOffsets": starting_offsets}
    if bootstrap_servers:
        opts["kafka.bootstrap.servers"] = bootstrap_servers
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return {**opts, **(extra or {})}


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topic records; ``path`` is a folder or a pattern of files and folders.

    With ``fmt="kafka"``, ``options`` are added to ``kafka_source_options(topic)``.
    """
    if fmt == "kafka":
        opts = kafka_source_options(topic, extra=options)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).options(**(options or {})).schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
