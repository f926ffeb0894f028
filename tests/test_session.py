"""Work folders come from the session's spark.checkpoint.dir."""

from __future__ import annotations

import os

from chatstats import session
from chatstats.operators import counts
from chatstats.operators.catalog import Dictionary
from chatstats.session import fresh_dir, materialize, work_dir
from chatstats.sources import tables
from tests.helpers import topic_frame


def test_work_folders_sit_under_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir").removeprefix("file:").rstrip("/")
    assert work_dir(spark).removeprefix("file:").startswith(configured)
    one, two = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert one != two
    assert one.removeprefix("file:").startswith(configured) and not os.path.exists(one.removeprefix("file:"))


def test_materialize_cuts_lineage_into_the_checkpoint_folder(spark):
    df = materialize(spark.range(100).selectExpr("id", "id * 2 AS twice"))
    assert df.count() == 100
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "Range" not in plan
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert any(name.startswith("rdd-") for name in os.listdir(folder))


def test_partitions_grow_with_the_input_files(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "odd [name] 50% {x}")
    spark.range(2000).repartition(3).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.endswith(".parquet"))
    escaped = path.translate({ord(c): "\\" + c for c in "[]{}"})
    stored = spark.read.parquet(escaped).selectExpr("id % 50 AS id")
    assert session.input_bytes(stored) == size
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 20)
    spread = session.partition_by(stored, "id")
    assert spread.rdd.getNumPartitions() >= 20
    assert spread.distinct().count() == 50
    assert session.input_bytes(spark.range(5)) == 0


def test_large_inputs_are_written_to_the_shuffle_as_they_come(spark, monkeypatch):
    def parts(size: int) -> int:
        monkeypatch.setattr(session, "input_bytes", lambda df: size)
        return session.partition_by(spark.range(5), "id").rdd.getNumPartitions()

    assert [parts(size << 20) for size in (400, 1000, 6400, 64_000)] == [100, 200, 200, 2000]


def test_emotes_are_matched_in_partitions_that_grow_with_the_topic(spark, tmp_path, monkeypatch):
    lines = [f":who PRIVMSG #room :Up and {n}" for n in range(500)]
    topic_frame(spark, lines).coalesce(1).write.parquet(str(tmp_path / "topic_records.parquet"))
    monkeypatch.setattr(session, "PARTITION_BYTES", 100)
    codes = spark.createDataFrame([("Up",)], "emote string")
    matched = counts.match_emotes(tables.topic_records(spark, str(tmp_path)), Dictionary(codes, 1))
    assert matched.rdd.getNumPartitions() > 20
    assert matched.count() == 500
