"""Tests for file-backed topics, Kafka connector row conversion and the backlog monitor."""

import logging
import threading

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests import brute_force
from tests.awkward_tables import from_epoch_ms
from tests.plan_checks import PLANS
from tests.support import collect_rows
from tickwarden.jobs.publishing import republish_alerts
from tickwarden.settings import configured
from tickwarden.sources.tables import read_table, stream_table
from tickwarden.sources.topics import (
    NARROW_TOPIC,
    RAW_TOPIC,
    FolderTopics,
    from_kafka_rows,
    open_topics,
    to_kafka_rows,
)
from tickwarden.streaming.backlog import (
    BacklogMonitor,
    KafkaBacklogGauge,
    FileBacklogGauge,
    monitored_detector_job,
)

PUBLISHED_SCHEMA = "topic string, record_offset bigint, partition_no int, record_rank int, record_key string, record_value string"


def test_hot_key_is_written_by_multiple_tasks_and_preserves_order(spark, tmp_path):
    rows = [
        (RAW_TOPIC, offset, 0, 0, "KRW-BUSY", "{}") for offset in reversed(range(2_000))
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert FolderTopics(spark, str(tmp_path)).publish(
            spark.createDataFrame(rows, PUBLISHED_SCHEMA), 0
        )
    files_by_mtime = sorted(
        tmp_path.rglob("part-*.parquet"), key=lambda file: file.stat().st_mtime_ns
    )
    offsets = [
        offset
        for file in files_by_mtime
        for offset in pq.read_table(file)["record_offset"].to_pylist()
    ]
    assert len(files_by_mtime) > 1 and offsets == list(range(2_000))


def test_to_kafka_rows_sets_partition_only_for_narrow_topic(spark):
    rows = [
        (NARROW_TOPIC, 7, 3, 1, "KRW-A", "narrow"),
        (RAW_TOPIC, 7, 3, 0, "KRW-A", "raw"),
    ]
    assert collect_rows(
        to_kafka_rows(spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1))
    ) == [
        {"topic": RAW_TOPIC, "partition": None, "key": "KRW-A", "value": "raw"},
        {"topic": NARROW_TOPIC, "partition": 3, "key": "KRW-A", "value": "narrow"},
    ]


def test_from_kafka_rows_maps_to_topic_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    [record] = collect_rows(
        from_kafka_rows(
            spark.createDataFrame(
                [(b"k", b"v", RAW_TOPIC, 2, 2**40, from_epoch_ms(5))], schema
            )
        )
    )
    assert record == {
        "topic": RAW_TOPIC,
        "partition_no": 2,
        "record_offset": 2**40,
        "record_ts": from_epoch_ms(5),
        "record_key": b"k",
        "record_value": b"v",
    }


def test_kafka_source_reads_from_earliest_offsets_in_bounded_batches(spark):
    options = open_topics(
        spark, "kafka://one:9092,two:9092", {"kafka.acks": "all"}
    ).stream_options(NARROW_TOPIC)
    assert (
        options["kafka.bootstrap.servers"] == "one:9092,two:9092"
        and options["kafka.acks"] == "all"
    )
    assert (options["subscribe"], options["startingOffsets"]) == (
        NARROW_TOPIC,
        "earliest",
    )
    assert int(options["maxOffsetsPerTrigger"]) > 0


def test_monitor_accounts_for_every_stored_record(spark, awkward_dir):
    readings = collect_rows(
        PLANS["live_backlog_monitor"](spark, awkward_dir).orderBy(
            "batch_id", "consumed"
        )
    )
    by_partition = brute_force.group_rows(
        brute_force.table(awkward_dir, "narrow_topic"), lambda row: row["partition_no"]
    )
    remaining = {partition: len(records) for partition, records in by_partition.items()}
    for reading in readings:
        remaining[reading["partition_no"]] -= reading["consumed"]
        assert reading["backlog"] == remaining[reading["partition_no"]]
    assert set(remaining.values()) == {0} and any(
        reading["backlog"] for reading in readings
    )


def make_kafka_progress(
    batch_id: int, start_offsets: tuple | None, end_offsets: tuple
) -> dict:
    start, end = (
        offsets and {NARROW_TOPIC: dict(zip("01", offsets))}
        for offsets in (start_offsets, end_offsets)
    )
    sources = [{"startOffset": start, "endOffset": end}]
    return {
        "batchId": batch_id,
        "timestamp": "2025-03-04T00:00:00.000Z",
        "batchDuration": 2_000,
        "sources": sources,
    }


def test_monitor_warns_on_lagging_kafka_partition(spark, tmp_path, caplog):
    monitor = BacklogMonitor(
        spark, str(tmp_path), KafkaBacklogGauge(lambda: {0: 150, 1: 9_100})
    )
    with caplog.at_level(logging.WARNING):
        for _ in ("new", "seen before"):
            monitor.record([make_kafka_progress(4, (0, 0), (100, 100))])
    readings = monitor.readings().select(
        "partition_no", "records_per_second", "backlog", "is_behind"
    )
    assert sorted(readings.collect()) == [(0, 50.0, 50, False), (1, 50.0, 9_000, True)]
    assert caplog.messages == [
        "the detector is behind on 1 partitions, by 9000 records"
    ]


def test_monitor_leaves_unknown_counts_null_and_detects_lag_during_stall(
    spark, tmp_path, caplog
):
    latest_offsets = {0: 1_000, 1: 0}
    monitor = BacklogMonitor(
        spark,
        str(tmp_path),
        KafkaBacklogGauge(lambda: latest_offsets),
        tolerance_seconds=0,
    )
    monitor.record([make_kafka_progress(0, None, (1_000, 0))])
    latest_offsets[1] += 70
    monitor.record_wait()
    readings = monitor.readings().select(
        "batch_id", "partition_no", "consumed", "backlog", "is_behind"
    )
    assert sorted(readings.collect()) == [
        (0, 0, None, 0, False),
        (0, 1, None, 0, False),
        (1, 0, 0, 0, False),
        (1, 1, 0, 70, True),
    ]
    assert caplog.messages == ["the detector is behind on 1 partitions, by 70 records"]


def test_monitor_records_backlog_and_warns_when_micro_batch_is_blocked(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warned = threading.Event()
    publish = FolderTopics.publish
    monkeypatch.setattr(
        "tickwarden.streaming.backlog.logger.warning", lambda *args: warned.set()
    )
    monkeypatch.setattr(
        FolderTopics,
        "publish",
        lambda *args, **kwargs: warned.wait(60) and publish(*args, **kwargs),
    )
    stored = read_table(spark, awkward_dir, "narrow_topic")
    monitor = BacklogMonitor(
        spark,
        str(tmp_path),
        FileBacklogGauge(lambda: stored),
        tolerance_seconds=1,
        interval_seconds=2,
    )
    records = stream_table(spark, awkward_dir, "narrow_topic")
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    monitored_detector_job(records, topics, str(tmp_path), monitor).catch_up(
        f"{tmp_path}/progress"
    )
    stalled = (
        monitor.readings()
        .filter("is_behind AND consumed = 0")
        .select("partition_no", "backlog")
        .distinct()
    )
    assert sum(backlog for _, backlog in stalled.collect()) == stored.count()
    assert monitor.readings().agg(F.sum("consumed")).first()[0] == stored.count()


def test_republish_distributes_hot_key_across_spark_partitions(
    spark, awkward_dir, monkeypatch
):
    partition_ids = set()
    monkeypatch.setattr(
        "pyspark.sql.readwriter.DataFrameWriter.save",
        lambda writer: partition_ids.update(
            writer._df.select(spark_partition_id()).collect()
        ),
    )
    archive = read_table(spark, awkward_dir, "alert_history").withColumn(
        "code", lit("KRW-BUSY")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        republish_alerts(archive, open_topics(spark, "kafka://one:9092"))
    assert len(partition_ids) == 8
