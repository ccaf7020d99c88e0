"""A deduplicated table of alerts from both detectors' topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tickwarden.sources.alerts import ALERT_KEY_COLUMNS, decode_and_validate_alerts
from tickwarden.sources.ticks import filter_accepted, rejected
from tickwarden.streaming.job import TRIGGER_EVERY_MINUTE, Stage, StreamJob
from tickwarden.streaming.ledger import AuditTables, aggregate_stage_counts
from tickwarden.streaming.live_table import LiveTable


def _merge_alert_occurrences(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*ALERT_KEY_COLUMNS).agg(
        F.min("first_record").alias("first_record"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
    )


def _aggregate_alert_occurrences(alerts: DataFrame) -> DataFrame:
    occurrences = alerts.select(
        *ALERT_KEY_COLUMNS,
        struct("record_ts", "topic", "partition_no", "record_offset", "rate").alias(
            "first_record"
        ),
        col("record_ts").alias("last_seen"),
        lit(1).alias("records"),
    )
    return _merge_alert_occurrences(occurrences)


_ALERTS = LiveTable(
    "alerts",
    "code string, alert_type string, raw_timestamp bigint, trade_price double, trade_volume double, "
    "first_record struct<record_ts: timestamp, topic: string, partition_no: int, record_offset: bigint, rate: double>, "
    "last_seen timestamp, records bigint",
    changes=_aggregate_alert_occurrences,
    merge=_merge_alert_occurrences,
    time="raw_timestamp",
)


def alert_store_job(records: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts valid alerts from a record stream and quarantines invalid records."""
    spark = records.sparkSession
    is_valid = isnull("reason")
    quarantine_columns = (
        "topic",
        "partition_no",
        "record_offset",
        "record_ts",
        "reason",
        "record_value",
    )
    counts = aggregate_stage_counts(
        _ALERTS.name,
        "record_offset",
        "record_value",
        passed=is_valid,
        rejected=~is_valid,
    )
    audit_tables = AuditTables(
        spark,
        output,
        [counts],
        lambda decoded_df: rejected(decoded_df, *quarantine_columns),
    )
    upsert = _ALERTS.upserter(spark, output)

    def write_batch(decoded_df: DataFrame, batch_id: int) -> None:
        with audit_tables.booking(decoded_df, batch_id):
            upsert(filter_accepted(decoded_df), batch_id)

    writer = decode_and_validate_alerts(records).writeStream
    return StreamJob(
        spark,
        [Stage(_ALERTS.name, writer.foreachBatch(write_batch), TRIGGER_EVERY_MINUTE)],
    )


def read_alert_store(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per alert, with its initial rate and topic, first and last seen times, and record count."""
    return _ALERTS.read(spark, output).select(
        *ALERT_KEY_COLUMNS,
        "first_record.rate",
        col("first_record.topic").alias("first_topic"),
        col("first_record.record_ts").alias("first_seen"),
        "last_seen",
        "records",
    )
