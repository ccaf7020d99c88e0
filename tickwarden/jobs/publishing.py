"""Batch jobs that publish stored records to the quarantine table, the alert topics and the notification table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickwarden.detector.records import build_alert_records
from tickwarden.functions.messages import notification_columns
from tickwarden.sources.ticks import (
    decode_narrow,
    filter_quarantine_candidates,
    rejected_records,
)
from tickwarden.sources.topics import ALERT_TOPICS, Topics
from tickwarden.storage.tables import VersionedTable
from tickwarden.streaming.notifications import is_notifiable


def quarantine_records(records: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid narrow records with their rejection reason and raw bytes, and return the table."""
    table = VersionedTable(records.sparkSession, f"{output}/quarantine")
    table.replace(
        rejected_records(decode_narrow(filter_quarantine_candidates(records)))
    )
    return table.read()


def republish_alerts(archive: DataFrame, topics: Topics, batch_id: int = 0) -> None:
    """Publish archived alerts with a non-null code to both alert topics, distributed across tasks by alert ID.

    For file-backed topics, the record offset is the alert ID and each `batch_id` is published only once.
    """
    alerts = archive.filter(col("code").isNotNull()).dropDuplicates(["alert_id"])
    alerts_with_offsets = alerts.withColumns(
        {"record_offset": col("alert_id"), "partition_no": lit(0)}
    )
    topics.publish_unordered(
        build_alert_records(alerts_with_offsets, ALERT_TOPICS), batch_id
    )


def render_notifications(archive: DataFrame, output: str) -> DataFrame:
    """Write a chat message for each complete archived alert and return the notification table."""
    alerts = archive.filter(is_notifiable()).dropDuplicates(["alert_id"])
    table = VersionedTable(archive.sparkSession, f"{output}/notifications")
    table.replace(alerts.select("alert_id", *notification_columns()))
    return table.read()
