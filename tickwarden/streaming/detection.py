"""Detector jobs that read the narrow topic, publish alert records and send chat notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tickwarden.detector.batch import BUFFER_FIELDS, compute_final_buffers
from tickwarden.detector.records import build_alert_records
from tickwarden.detector.rules import Limits
from tickwarden.detector.stream import detect_in_stream
from tickwarden.functions.times import from_epoch_seconds
from tickwarden.sources.ticks import (
    TICK_KEY_COLUMNS,
    filter_accepted,
    decode_narrow,
    rejected_records,
    screen_narrow,
)
from tickwarden.sources.topics import (
    ALERT_TOPICS,
    EPOCH_ALERT_TOPIC,
    ISO_ALERT_TOPIC,
    NARROW_TOPIC,
    RAW_TOPIC,
    RECORD_ORDER,
    Topics,
)
from tickwarden.storage.tables import AppendTable
from tickwarden.streaming.fanout import fanout_stage
from tickwarden.streaming.job import Stage, StreamJob
from tickwarden.streaming.landing import LANDING, landing_stage
from tickwarden.streaming.ledger import AuditTables, read_totals, aggregate_stage_counts
from tickwarden.streaming.notifications import Notifier, notifier_stage

DETECTOR_STAGE = "detector"


def detector_stage(
    records: DataFrame,
    topics: Topics,
    alert_topics: Sequence[str],
    output: str,
    limits: Limits,
    *,
    markets: DataFrame | None = None,
    starting_buffers: DataFrame | None = None,
) -> Stage:
    """Detect alerts in the narrow topic and publish them to `alert_topics`, with `AuditTables` under `output`.

    If `markets` is given, only ticks eligible for notification are evaluated: timestamped ticks of listed codes.
    """

    def decode_ticks(df: DataFrame) -> DataFrame:
        ticks = filter_accepted(decode_narrow(df)).select(
            *RECORD_ORDER, *TICK_KEY_COLUMNS, "timestamp"
        )
        return ticks if markets is None else ticks.dropna(subset="timestamp")

    is_input = isnull("topic")
    is_rejected = isnotnull("reason")
    count_exprs = [
        aggregate_stage_counts(
            DETECTOR_STAGE,
            "record_offset",
            "record_value",
            is_input & ~is_rejected,
            is_rejected,
        ),
        *(
            aggregate_stage_counts(
                topic, "record_offset", "record_value", col("topic") == topic
            )
            for topic in alert_topics
        ),
    ]
    audit = AuditTables(records.sparkSession, output, count_exprs, rejected_records)

    def publish(batch: DataFrame, batch_id: int) -> None:
        with audit.booking(batch, batch_id) as is_new:
            if is_new:
                topics.publish(batch.filter(~is_input), batch_id, keys_together=True)

    alerts = detect_in_stream(
        records,
        RECORD_ORDER,
        limits,
        starting_buffers,
        decode=decode_ticks,
        markets=markets,
    )
    alert_records = build_alert_records(
        alerts.withColumn("tick_ts", from_epoch_seconds("timestamp")), alert_topics
    )
    alert_records = alert_records.withColumns(
        {name: col(name).cast("binary") for name in ("record_key", "record_value")}
    )
    # Validation results share a micro-batch with the alerts, so they are recorded only after the alerts are published.
    combined = alert_records.unionByName(
        screen_narrow(records, markets).drop("topic"), allowMissingColumns=True
    )
    return Stage(
        DETECTOR_STAGE, combined.writeStream.foreachBatch(publish), topics.interval
    )


def detector_job(
    records: DataFrame,
    topics: Topics,
    output: str,
    limits: Limits = Limits(),
    archive: DataFrame | None = None,
) -> StreamJob:
    """Monitor every code in the narrow topic and publish alerts with ISO timestamps.

    If an `archive` of earlier ticks is given, each code's buffers are initialized from it and need no
    warm-up. The initial buffers are built once; after a restart the job resumes from its own state.
    """
    buffers = (
        None
        if archive is None
        else _stream_initial_buffers(archive, f"{output}/starting_buffers", limits)
    )
    detector = detector_stage(
        records, topics, [ISO_ALERT_TOPIC], output, limits, starting_buffers=buffers
    )
    return StreamJob(records.sparkSession, [detector])


def _stream_initial_buffers(archive: DataFrame, path: str, limits: Limits) -> DataFrame:
    """Return the archive's final buffers as a stream, so the checkpoint records that they have been consumed."""
    table = AppendTable(archive.sparkSession, path)
    if table.latest() < 0:
        table.append(compute_final_buffers(archive, limits), 0)
    return archive.sparkSession.readStream.schema(
        f"code string, {BUFFER_FIELDS}"
    ).parquet(f"{path}/{table.label}=*")


def notifying_detector_job(
    records: DataFrame,
    markets: DataFrame,
    topics: Topics,
    output: str,
    notifier: Notifier,
    limits: Limits = Limits(),
) -> StreamJob:
    """Monitor the subscribed codes, publish alerts with epoch-second timestamps, and send a notification for each.

    Notifications are sent by a separate stage that reads the alert topic, so a slow chat service
    never delays detection.
    """
    return StreamJob(
        records.sparkSession,
        [
            detector_stage(
                records, topics, [EPOCH_ALERT_TOPIC], output, limits, markets=markets
            )
        ],
        [notifier_stage(topics.stream(EPOCH_ALERT_TOPIC), output, notifier)],
    )


def feed_to_alerts_job(
    frames: DataFrame,
    markets: DataFrame,
    tick_topics: Topics,
    alert_topics: Topics,
    output: str,
    notifier: Notifier,
    limits: Limits = Limits(),
) -> StreamJob:
    """Build the end-to-end pipeline: fan-out, raw landing, detection into both alert topics, and notifications.

    The stages write their tables to the `feed`, `landing` and `detector` subdirectories of `output`.
    """
    detector_output = f"{output}/detector"
    return StreamJob(
        frames.sparkSession,
        [fanout_stage(frames, markets, tick_topics, f"{output}/feed")],
        [
            detector_stage(
                tick_topics.stream(NARROW_TOPIC),
                alert_topics,
                ALERT_TOPICS,
                detector_output,
                limits,
            ),
            landing_stage(tick_topics.stream(RAW_TOPIC), f"{output}/landing"),
        ],
        [
            notifier_stage(
                alert_topics.stream(EPOCH_ALERT_TOPIC), detector_output, notifier
            )
        ],
    )


def read_run_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the totals for both tick topics, landing and detection of a running or stopped `feed_to_alerts_job`."""
    return (
        read_totals(spark, f"{output}/feed", RAW_TOPIC, NARROW_TOPIC)
        .union(read_totals(spark, f"{output}/landing", LANDING))
        .union(read_totals(spark, f"{output}/detector", DETECTOR_STAGE))
    )
