"""Writers: idempotent appends, upserts, rebuilds and topic records."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatstats.plans import outputs
from chatstats.sinks import tables as sink_tables
from chatstats.sinks import topic as topic_sink
from chatstats.sources import tables


def test_append_twice_changes_nothing(spark, sf0001, tmp_path):
    rows = outputs.hourly_channel_rows(spark, sf0001)
    path = str(tmp_path / sink_tables.CHANNEL_COUNTS_TABLE)
    first = sink_tables.append_new_rows(spark, rows, path).count()
    second = sink_tables.append_new_rows(spark, rows, path).count()
    assert first == second == rows.count()


def test_overlapping_appends_add_only_unseen_windows(spark, sf0001, tmp_path):
    """Appends whose time ranges overlap add each window's rows once, whatever the order."""
    rows = outputs.hourly_channel_rows(spark, sf0001)
    hours = sorted(r.timestamp for r in rows.select("timestamp").distinct().collect())
    cut1, cut2 = hours[len(hours) // 3], hours[2 * len(hours) // 3]
    late = rows.where(F.col("timestamp") >= cut1)
    early = rows.where(F.col("timestamp") < cut2)
    path = str(tmp_path / sink_tables.CHANNEL_COUNTS_TABLE)
    sink_tables.append_new_rows(spark, late, path)
    table = sink_tables.append_new_rows(spark, early, path)
    assert table.count() == rows.count()
    assert table.select("id").distinct().count() == rows.count()


def test_upsert_keeps_existing_rows_and_reruns_are_no_ops(spark, sf0001, tmp_path):
    stored = tables.channel_emote_history(spark, sf0001)
    new_rows = outputs.hourly_channel_rows(spark, sf0001)
    path = str(tmp_path / "merged")
    once = outputs.upsert_counts(spark, stored, new_rows, path)
    n = once.count()
    twice = outputs.upsert_counts(spark, stored, new_rows, path)
    assert twice.count() == n == stored.count() + new_rows.count()
    kept = twice.join(stored.select("id", F.col("count").alias("old")), "id")
    assert kept.where(F.col("count") != F.col("old")).count() == 0
    # An overlapping input (half of the new rows again) adds nothing either.
    outputs.upsert_counts(spark, stored, new_rows.sample(0.5, seed=3), path)
    assert spark.read.parquet(path).count() == n


def test_topic_records_round_trip(spark, sf0001, tmp_path):
    lines = tables.feed_lines(spark, sf0001).select("line")
    out = str(tmp_path / "topic")
    topic_sink.publish_lines(lines, path=out)
    back = spark.read.parquet(out)
    assert back.where(F.col("key").isNotNull()).count() == 0
    decoded = back.select(F.decode("value", "UTF-8").alias("line"))
    assert decoded.exceptAll(lines).count() == 0 and lines.exceptAll(decoded).count() == 0


def test_replay_replaces_contents(spark, sf0001, tmp_path):
    root = str(tmp_path)
    want = outputs.topic_line_replay(spark, sf0001, root).count()
    path = f"{root}/{sink_tables.CHANNEL_COUNTS_TABLE}"
    stale = spark.read.parquet(path).limit(3).withColumn("id", F.concat(F.lit("old-"), "id"))
    stale.write.mode("append").parquet(path)
    assert spark.read.parquet(path).count() == want + 3
    assert outputs.topic_line_replay(spark, sf0001, root).count() == want


def test_recounted_hours_replace_earlier_counts(spark, sf0001, tmp_path):
    rows = outputs.hourly_channel_rows(spark, sf0001)
    path = str(tmp_path / "counts")
    early = rows.withColumn("count", F.lit(0).cast("long"))
    span = sink_tables.time_span(tables.topic_records(spark, sf0001), "timestamp")
    sink_tables.replace_hours(spark, early, path, span)
    last = rows.agg(F.max("timestamp")).first()[0]
    fewer = rows.where(F.col("timestamp") != last)  # an hour that has no counts any more
    for want in (rows, fewer):
        table = sink_tables.replace_hours(spark, want, path, span)
        assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0
    assert sink_tables.replace_hours(spark, rows.where("false"), path, None).count() == fewer.count()


def test_ids_and_hours_do_not_depend_on_the_session_time_zone(spark, sf0001):
    want = {(row.id, row["count"]) for row in outputs.hourly_channel_rows(spark, sf0001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = {(row.id, row["count"]) for row in outputs.hourly_channel_rows(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == want


def test_kafka_options():
    from chatstats.sources.topic import kafka_source_options

    assert kafka_source_options("chat") == {"subscribe": "chat", "startingOffsets": "earliest"}
    assert kafka_source_options(
        "chat", "b1:9092,b2:9092", "latest", 50_000, {"kafka.security.protocol": "SSL"}
    ) == {
        "subscribe": "chat",
        "startingOffsets": "latest",
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "maxOffsetsPerTrigger": "50000",
        "kafka.security.protocol": "SSL",
    }
    assert topic_sink.kafka_sink_options("chat", "b1:9092", 65536) == {
        "topic": "chat",
        "kafka.bootstrap.servers": "b1:9092",
        "kafka.batch.size": "65536",
    }


def test_cassandra_options():
    # Made-up connection settings, for the option names only.
    assert sink_tables.cassandra_options("chat", "emote_occurrences") == {
        "keyspace": "chat",
        "table": "emote_occurrences",
    }
    assert sink_tables.cassandra_options("chat", "t", "db1", "u", "p") == {
        "keyspace": "chat",
        "table": "t",
        "spark.cassandra.connection.host": "db1",
        "spark.cassandra.auth.username": "u",
        "spark.cassandra.auth.password": "p",
    }


def test_upsert_into_store_writes_each_row(spark, sf0001, tmp_path):
    rows = outputs.hourly_total_rows(spark, sf0001)
    path = str(tmp_path / "store")
    sink_tables.upsert_into_store(rows, "parquet", {"path": path})
    assert spark.read.parquet(path).count() == rows.count()


def test_text_log_round_trip(spark, sf0001, tmp_path):
    from chatstats.sources import irc_log

    lines = tables.feed_lines(spark, sf0001).select("line").where(~F.col("line").contains("\n"))
    lines.coalesce(3).write.text(str(tmp_path / "log"))
    back = irc_log.read_text_log(spark, str(tmp_path / "log"))
    assert back.columns == ["line_id", "ts", "line"]
    assert back.select("line").exceptAll(lines).count() == 0
    assert lines.exceptAll(back.select("line")).count() == 0
    assert back.select("line_id").distinct().count() == back.count()
    assert back.where(F.col("ts").isNull()).count() == 0


def test_appended_files_keep_the_column_order(spark, sf0001, tmp_path):
    rows = outputs.hourly_channel_rows(spark, sf0001)
    path = str(tmp_path / "ordered")
    sink_tables.append_new_rows(spark, rows.limit(5), path)
    sink_tables.append_new_rows(spark, rows, path)
    import glob

    import pyarrow.parquet as pq

    for f in glob.glob(f"{path}/*.parquet"):
        assert pq.read_schema(f).names[: len(rows.columns)] == rows.columns
