"""The forwarding service: captured chat of followed channels, published as it comes.

Two streams share the work. The first stores every admitted line once, as a
record of what was forwarded; the second publishes the stored lines. Each
resumes from its checkpoint, so a restart neither loses nor repeats lines in a
file sink; a Kafka topic may get a last batch again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chatstats.sinks.tables import read_written
from chatstats.sinks.topic import publish_stream
from chatstats.sources.tables import FEED_LINES

FORWARDED, TOPIC = "forwarded_lines", "topic"


def forward(admitted: DataFrame, root: str, **sink: object) -> None:
    """Process what the stream ``admitted`` has by now; ``sink`` goes to ``publish_stream``.

    ``root`` keeps the forwarded lines, both checkpoints and, without another
    sink, the published records.
    """
    stored = os.path.join(root, FORWARDED)
    (
        admitted.select(*FEED_LINES.names)
        .writeStream.option("checkpointLocation", os.path.join(root, "_admitting"))
        .trigger(availableNow=True)
        .start(stored, format="parquet")
        .awaitTermination()
    )
    lines = admitted.sparkSession.readStream.schema(FEED_LINES).parquet(stored)
    writer = publish_stream(lines, os.path.join(root, "_publishing"), **(sink or {"path": os.path.join(root, TOPIC)}))
    writer.trigger(availableNow=True).start().awaitTermination()


def forwarded_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines forwarded so far."""
    return read_written(spark, os.path.join(root, FORWARDED), FEED_LINES)
