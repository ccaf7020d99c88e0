"""Fan out the ticker feed to the raw topic (full messages) and the narrow topic (five-field ticks for detectors)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tickwarden.functions.json_values import ANY, INTEGER, STRING, variant_to_json
from tickwarden.functions.numbers import floor_div
from tickwarden.functions.times import SECOND_MS
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.sources.ticks import (
    is_snapshot,
    payload_rejection_reason,
    rejected,
    with_listing,
)
from tickwarden.sources.topics import NARROW_TOPIC, RAW_TOPIC, Topics
from tickwarden.streaming.job import Stage, StreamJob
from tickwarden.streaming.ledger import AuditTables, aggregate_stage_counts


def route_frames(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Add routing columns to each frame. Snapshots are skipped: they get neither a `code` nor a `reason`.

    A frame with a `code` goes to the raw topic. It also gets a `narrow_value` unless it has a rejection `reason`.
    Price and volume pass through unchanged; validating them is the detector's responsibility.
    """
    fields = {
        "code": STRING,
        "stream_type": STRING,
        "trade_price": ANY,
        "trade_volume": ANY,
        "timestamp": INTEGER,
    }
    should_process = col("code").isNull() | ~is_snapshot()
    is_incomplete = (
        col("trade_price").isNull()
        | col("trade_volume").isNull()
        | col("timestamp").isNull()
    )
    rejection_reason = (
        when(isnull("code"), "bad_code")
        .when(~col("is_listed"), "unlisted")
        .when(is_incomplete, "incomplete")
    )
    return (
        with_listing(with_json_fields(frames, "payload", fields), markets)
        .withColumn(
            "reason",
            when(
                should_process,
                coalesce(payload_rejection_reason("payload"), rejection_reason),
            ),
        )
        .withColumn("code", when(should_process, col("code")))
        .withColumn(
            "narrow_value",
            when(isnotnull("code") & isnull("reason"), _build_narrow_json()),
        )
        .select(*frames.columns, "code", "listed_partition", "reason", "narrow_value")
    )


def _build_narrow_json() -> Column:
    fields = {
        "code": to_json(col("code").cast("variant")),
        "trade_price": variant_to_json("trade_price"),
        "trade_volume": variant_to_json("trade_volume"),
        "raw_timestamp": col("timestamp").cast("string"),
        "timestamp": floor_div("timestamp", SECOND_MS).cast("string"),
    }
    entries = [concat(lit(f'"{name}":'), value) for name, value in fields.items()]
    return concat(lit("{"), concat_ws(",", *entries), lit("}"))


def build_feed_records(routed: DataFrame) -> DataFrame:
    """Build the records for both topics, keyed by code and ordered by frame."""

    def build_record(
        rank: int, topic: str, partition: Column, value_col: str
    ) -> Column:
        return struct(
            lit(topic).alias("topic"),
            partition.alias("partition_no"),
            lit(rank).alias("record_rank"),
            col(value_col).alias("record_value"),
        )

    raw = build_record(0, RAW_TOPIC, lit(None).cast("int"), "payload")
    narrow = build_record(1, NARROW_TOPIC, col("listed_partition"), "narrow_value")
    return (
        routed.filter(col("code").isNotNull())
        .withColumnsRenamed({"frame_id": "record_offset", "code": "record_key"})
        .select("record_offset", "record_key", inline(array(raw, narrow)))
        .filter(col("record_value").isNotNull())
    )


def fanout_stage(
    frames: DataFrame, markets: DataFrame, topics: Topics, output: str
) -> Stage:
    """Publish both topics, with `AuditTables` under `output`. Frames accepted for the raw topic feed the narrow one."""
    has_code = isnotnull("code")
    is_rejected = isnotnull("reason")
    narrow_record = coalesce("narrow_value", "payload")
    count_exprs = [
        aggregate_stage_counts(
            RAW_TOPIC,
            "frame_id",
            "payload",
            has_code,
            ~has_code & is_rejected,
            skipped=~has_code & ~is_rejected,
        ),
        aggregate_stage_counts(
            NARROW_TOPIC,
            "frame_id",
            narrow_record,
            has_code & ~is_rejected,
            has_code & is_rejected,
        ),
    ]
    audit = AuditTables(
        frames.sparkSession,
        output,
        count_exprs,
        lambda routed: rejected(routed, *frames.columns, "reason"),
    )

    def publish(routed: DataFrame, batch_id: int) -> None:
        with audit.booking(routed, batch_id) as is_new:
            if is_new:
                topics.publish(build_feed_records(routed), batch_id)

    return Stage(
        "fanout",
        route_frames(frames, markets).writeStream.foreachBatch(publish),
        topics.interval,
    )


def fanout_job(
    frames: DataFrame, markets: DataFrame, topics: Topics, output: str
) -> StreamJob:
    """Build a standalone fan-out job; see `fanout_stage`."""
    return StreamJob(
        frames.sparkSession, [fanout_stage(frames, markets, topics, output)]
    )
