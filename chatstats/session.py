"""Session construction and the shared work folder.

Jobs that materialise tables (sinks, streaming checkpoints, quarantine tables)
write below the folder named by ``spark.checkpoint.dir``. On a cluster this
must be a shared file system that every executor and the driver can reach; a
job never falls back to a machine-local folder there. Only a local-mode
session without the setting gets a fresh folder in the system temp area, which
is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Size of the input files behind one partition of ``partition_by``.
PARTITION_BYTES = 4 << 20

# With more partitions than this (Spark's default bypassMergeThreshold), a task
# no longer writes rows to the shuffle as they come, but holds its whole output
# in memory to sort it. So partitions first grow to LARGE_PARTITION_BYTES.
STREAMED_PARTITIONS = 200
LARGE_PARTITION_BYTES = 32 << 20

# Settings every job relies on: UTC for all hour/day arithmetic, adaptive
# execution for partition coalescing and skewed joins, and RocksDB for
# streaming state, which keeps large state on local disk rather than in
# executor memory (with changelog checkpoints, each commit uploads only the
# changes).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs checkpoint small derived tables (``materialize``); let Spark delete
    # those files once nothing refers to them, so the shared folder does not
    # fill up on a long-lived session.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "chatstats",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When it
    is unset, a local-mode session gets a new folder under the temp area,
    recorded as the context's checkpoint folder; any other session raises.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder that "
            "all executors can reach"
        )
    # The setting is fixed when the context starts, so a local session
    # without it records the new folder as the context's checkpoint folder.
    path = tempfile.mkdtemp(prefix="chatstats-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder, to be made by its first writer, below the work folder, for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    For small derived tables that a job reads several times (such as the
    roster history), so they are computed once. The data lives in the folder
    named by ``spark.checkpoint.dir``, so losing an executor loses nothing.
    """
    spark = df.sparkSession
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if it comes from elsewhere."""
    files = [] if df.isStreaming else df.inputFiles()
    if not files:
        return 0
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file)) for file in files]
    return df.sparkSession.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0] or 0


def partition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows with equal ``columns`` together, in more partitions the larger the input.

    Spark's own number of partitions is fixed, and small ones are merged by
    their compressed size, so what a task holds in memory would grow.
    """
    size = input_bytes(df)
    parts = -(-size // PARTITION_BYTES)
    if parts > STREAMED_PARTITIONS:
        parts = max(STREAMED_PARTITIONS, -(-size // LARGE_PARTITION_BYTES))
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *columns)
    return df.repartition(*columns)
