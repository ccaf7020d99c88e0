"""Batch job plans that run on the stored tables; each returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.functions.json_values import ANY, NUMBER, STRING
from tickwarden.jobs import archive, landed, publishing
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.plans.inputs import read_payloads
from tickwarden.sources.landed import restore_landed
from tickwarden.sources.tables import read_table, table_path
from tickwarden.sources.topics import ALERT_TOPICS, FolderTopics
from tickwarden.storage.scratch import new_scratch_path

_N_INCREMENTAL_LOADS = 3


def batch_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on the full tick archive and return the alert table."""
    ticks = spark.read.parquet(table_path(data_dir, "tick_history"))
    return archive.detect_archive(ticks, new_scratch_path(spark, "detect"))


def incremental_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archive in three incremental loads and return each code's final state."""
    ticks = read_table(spark, data_dir, "tick_history")
    detector = archive.IncrementalDetector(
        spark, new_scratch_path(spark, "incremental")
    )
    for end_seq in archive.compute_load_boundaries(ticks, _N_INCREMENTAL_LOADS):
        detector.advance(ticks, end_seq)
    return detector.summary()


def landed_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alerts by replaying the landed files."""
    return landed.replay_landed(
        spark, _get_landing_dir(spark, data_dir), new_scratch_path(spark, "replay")
    )


def landed_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into one typed table."""
    return landed.compact_landed(
        spark, _get_landing_dir(spark, data_dir), new_scratch_path(spark, "compact")
    )


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tick archive with the landed ticks it is missing."""
    ticks = read_table(spark, data_dir, "tick_history")
    return landed.backfill_archive(
        ticks, _get_landing_dir(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine narrow-topic records that are invalid for the detector, with the rejection reason and raw bytes."""
    records = read_payloads(spark, data_dir, "narrow_topic")
    return publishing.quarantine_records(records, new_scratch_path(spark, "quarantine"))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each stored alert as a human-readable chat message."""
    alerts = read_table(spark, data_dir, "alert_history")
    return publishing.render_notifications(alerts, new_scratch_path(spark, "messages"))


def alert_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored alerts in both wire formats and read them back as a consumer would."""
    topics = FolderTopics(spark, new_scratch_path(spark, "republish"))
    publishing.republish_alerts(read_table(spark, data_dir, "alert_history"), topics)
    json_fields = {"alert_type": STRING, "rate": NUMBER, "timestamp": ANY}
    return with_json_fields(
        topics.read(*ALERT_TOPICS), "record_value", json_fields
    ).select(
        col("record_offset").alias("alert_id"),
        "topic",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        "alert_type",
        "rate",
        col("timestamp").cast("string").alias("wire_timestamp"),
    )


def _get_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landed")
    restore_landed(read_payloads(spark, data_dir, "landed_lines"), landing_dir)
    return landing_dir
