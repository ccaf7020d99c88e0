"""Land the raw topic as JSON Lines files, which outlive the topic's retention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull

from tickwarden.functions.json_values import to_single_line_json
from tickwarden.functions.times import format_file_timestamp
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.sources.ticks import (
    filter_accepted,
    payload_rejection_reason,
    rejected_records,
)
from tickwarden.storage.tables import AppendTable
from tickwarden.streaming.job import TRIGGER_EVERY_MINUTE, Stage, StreamJob
from tickwarden.streaming.ledger import AuditTables, aggregate_stage_counts

LANDING = "landing"


def landing_path(output: str) -> str:
    """Return the directory a landing job writes its files to; read them with `read_landed`."""
    return f"{output}/lines"


def landing_stage(records: DataFrame, output: str) -> Stage:
    """Once a minute, write each valid JSON record as one line and quarantine the rest.

    Files go under `batch=<number>/landed_at=<yyyyMMdd_HHmmss>`, using the micro-batch's UTC time. File names are
    unique, empty intervals produce no files, and each record is parsed once and landed exactly once.
    """
    spark = records.sparkSession
    is_json = isnull("reason")
    landing_table = AppendTable(
        spark, landing_path(output), partition_by="landed_at", file_format="text"
    )
    count_expr = aggregate_stage_counts(
        LANDING, "record_offset", "record_value", passed=is_json, rejected=~is_json
    )
    audit = AuditTables(spark, output, [count_expr], rejected_records)
    line_text = to_single_line_json(col("record_value").cast("string")).alias(
        "line_text"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with audit.booking(batch, batch_id):
            landing_table.append(
                filter_accepted(batch).select(line_text, "landed_at"), batch_id
            )

    validated = with_json_fields(records, "record_value", {}).withColumns(
        {
            "reason": payload_rejection_reason("record_value", "is_json"),
            "landed_at": format_file_timestamp(current_timestamp()),
        }
    )
    return Stage(
        LANDING, validated.writeStream.foreachBatch(write_batch), TRIGGER_EVERY_MINUTE
    )


def landing_job(records: DataFrame, output: str) -> StreamJob:
    """Build a standalone landing job; see `landing_stage`."""
    return StreamJob(records.sparkSession, [landing_stage(records, output)])
