"""Send chat notifications from the executors and log the delivery status of each message.

Delivery is at-least-once: a shutdown or executor failure between sending and logging causes duplicate messages.
Each micro-batch is partitioned by code, so one task sends a code's messages in order while partitions run in parallel.
"""

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, first, lit, when

from tickwarden.functions.messages import notification_columns
from tickwarden.functions.numbers import is_finite
from tickwarden.sources.alerts import decode_published_alerts
from tickwarden.storage.tables import AppendTable
from tickwarden.streaming.job import Stage, StreamJob
from tickwarden.streaming.new_alerts import filter_new_alerts

logger = logging.getLogger(__name__)

# Takes a payload of `text`, `username` and `icon_emoji`, and raises if delivery fails.
Sender = Callable[[Mapping[str, str]], None]

# `position` and `partition_no` identify the source alert: a record's offset and partition, or an alert id.
_MESSAGE_SCHEMA = (
    "position bigint, partition_no int, code string, alert_type string, rate double, tick_ts timestamp, "
    "username string, icon_emoji string, message string"
)
_LOG_SCHEMA = f"{_MESSAGE_SCHEMA}, attempts int, error_text string"
_MESSAGE_KEY = ("position", "partition_no", "alert_type")


def dry_run_sender(payload: Mapping[str, str]) -> None:
    """Serialize the payload without sending it."""
    json.dumps(payload)


def webhook_sender(url: str, timeout_seconds: float = 10.0) -> Sender:
    """Return a sender that posts each payload as JSON to a chat service's incoming webhook."""

    def post(payload: Mapping[str, str]) -> None:
        request = urllib.request.Request(
            url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return post


@dataclass(frozen=True)
class Notifier:
    """Wraps a sender with retries and exponential backoff. The sender must be picklable."""

    sender: Sender
    max_attempts: int = 3
    pause_seconds: float = 0.5

    def send(self, payload: Mapping[str, str]) -> tuple[int, str | None]:
        """Send the payload and return the attempt count and the last error (None on success)."""
        for attempt in range(1, self.max_attempts + 1):
            try:
                self.sender(payload)
                return attempt, None
            except Exception as error:
                if attempt == self.max_attempts:
                    return attempt, f"{type(error).__name__}: {error}"
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return 0, "not attempted"


def is_notifiable() -> Column:
    """Return a predicate matching archived alerts that have every field a message requires."""
    has_finite_values = (
        is_finite("trade_price") & is_finite("trade_volume") & is_finite("rate")
    )
    return col("code").isNotNull() & col("tick_ts").isNotNull() & has_finite_values


def notifier_stage(
    alert_records: DataFrame, output_path: str, notifier: Notifier
) -> Stage:
    """Build a stage that sends every alert in an alert topic and logs each delivery result under `output_path`."""
    log_table = _delivery_log_table(alert_records.sparkSession, output_path)
    messages = _build_messages(
        decode_published_alerts(alert_records),
        col("record_offset"),
        col("partition_no"),
    )

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        _send_and_log(batch, notifier, log_table, batch_id)

    return Stage("notifier", messages.writeStream.foreachBatch(send_batch))


def delivery_job(alerts: DataFrame, output_path: str, notifier: Notifier) -> StreamJob:
    """Build a job that deduplicates a stream of archived alerts and sends them in `alert_id` order.

    Each delivery result is logged under `output_path`.
    """
    log_table = _delivery_log_table(alerts.sparkSession, output_path)

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        if log_table.has(batch_id):
            return
        new_alerts, metadata = filter_new_alerts(
            batch, batch_id, log_table.notes(), output_path
        )
        messages = _build_messages(
            new_alerts.dropDuplicates(["alert_id"]),
            col("alert_id"),
            lit(None).cast("int"),
        )
        _send_and_log(messages, notifier, log_table, batch_id, metadata)

    writer = alerts.filter(is_notifiable()).writeStream.foreachBatch(send_batch)
    return StreamJob(alerts.sparkSession, [Stage("notifier", writer)])


def read_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """Return every logged message with its total `attempts`; `error_text` is null once it has been delivered."""
    initial_deliveries = _delivery_log_table(spark, output_path).read(
        if_new=_LOG_SCHEMA
    )
    retry_table = _retry_log_table(spark, output_path)
    if retry_table.latest() < 0:
        return initial_deliveries
    is_failed = col("error_text").isNotNull()
    value_cols = [
        name
        for name in initial_deliveries.columns
        if name not in (*_MESSAGE_KEY, "attempts", "error_text")
    ]
    retried_deliveries = (
        initial_deliveries.filter(is_failed)
        .unionByName(retry_table.read())
        .groupBy(*_MESSAGE_KEY)
        .agg(
            *(first(name).alias(name) for name in value_cols),
            F.sum("attempts").cast("int").alias("attempts"),
            when(every(is_failed), F.max("error_text")).alias("error_text"),
        )
    )
    return initial_deliveries.filter(~is_failed).unionByName(retried_deliveries)


def resend_failed(spark: SparkSession, output_path: str, notifier: Notifier) -> None:
    """Retry the logged messages that have not yet been delivered."""
    retry_table = _retry_log_table(spark, output_path)
    failed = (
        read_deliveries(spark, output_path)
        .filter(col("error_text").isNotNull())
        .drop("attempts", "error_text")
    )
    _send_and_log(failed, notifier, retry_table, retry_table.latest() + 1)


def _delivery_log_table(spark: SparkSession, output_path: str) -> AppendTable:
    return AppendTable(spark, f"{output_path}/notifications")


def _retry_log_table(spark: SparkSession, output_path: str) -> AppendTable:
    return AppendTable(spark, f"{output_path}/notification_retries")


def _build_messages(
    alerts: DataFrame, position: Column, partition: Column
) -> DataFrame:
    source_cols = [position.alias("position"), partition.alias("partition_no")]
    return alerts.select(
        *source_cols, "code", "alert_type", "rate", "tick_ts", *notification_columns()
    )


def _send_and_log(
    messages: DataFrame,
    notifier: Notifier,
    log_table: AppendTable,
    batch_id: int,
    metadata: dict | None = None,
) -> None:
    if log_table.append(_deliver(messages, notifier), batch_id, notes=metadata):
        failed_count, error = (
            log_table.read_batch(batch_id)
            .agg(count("error_text"), F.max("error_text"))
            .first()
        )
        if failed_count:
            logger.warning(
                "notifier, batch %d: %d messages were not delivered (%s)",
                batch_id,
                failed_count,
                error,
            )


def _deliver(messages: DataFrame, notifier: Notifier) -> DataFrame:
    """Return the messages with their delivery results. They are sent lazily, when the DataFrame is written."""

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.select(
                ["message", "username", "icon_emoji"]
            ).rename_columns({"message": "text"})
            attempts, errors = zip(*map(notifier.send, payloads.to_pylist()))
            with_attempts = batch.append_column(
                "attempts", pa.array(attempts, pa.int32())
            )
            yield with_attempts.append_column(
                "error_text", pa.array(errors, pa.string())
            )

    # Sort `alert_type` descending so a tick's volume alert is sent before its price alert.
    sorted_df = messages.repartition("code").sortWithinPartitions(
        "position", "partition_no", desc("alert_type")
    )
    return sorted_df.mapInArrow(send_partition, _LOG_SCHEMA)
