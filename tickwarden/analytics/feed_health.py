"""Data quality audits of the ingestion path from the feed to the topics and the landed files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    timestamp_micros,
    try_add,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

from tickwarden.functions.json_values import STRING, json_type
from tickwarden.functions.numbers import ceil_div, floor_div, max_of
from tickwarden.functions.times import (
    MINUTE_MS,
    parse_file_timestamp,
    truncate_timestamp,
)
from tickwarden.operators.blocks import with_running_totals
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.json_payloads import with_json_document, with_json_fields
from tickwarden.sources.ticks import (
    TICK_KEY_COLUMNS,
    filter_accepted,
    decode_messages,
    decode_narrow,
    is_snapshot,
    with_listing,
)
from tickwarden.storage.scratch import stage

FRAME_CLASSES = (
    "unreadable",
    "no_code",
    "snapshots",
    "unlisted",
    "incomplete",
    "ticks",
)

# Outage detection is hierarchical: each level groups this many time buckets into one period.
_CELLS_PER_PERIOD = 2**20


def classify_frames(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Decode the frames and add `frame_class`, the first matching class in `FRAME_CLASSES`."""
    decoded = with_listing(
        decode_messages(frames, "payload", stream_type=STRING), markets
    )
    return decoded.withColumn(
        "frame_class",
        when(~col("is_object"), "unreadable")
        .when(col("code").isNull(), "no_code")
        .when(is_snapshot(), "snapshots")
        .when(~col("is_listed"), "unlisted")
        .when(col("reason").isNotNull(), "incomplete")
        .otherwise("ticks"),
    )


def audit_sessions(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each feed session's start and end times and its frame counts by class."""
    frame_class = col("frame_class")
    return (
        classify_frames(frames, markets)
        .groupBy("session_id")
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("closed_at"),
            count("*").alias("frames"),
            *(count_if(frame_class == name).alias(name) for name in FRAME_CLASSES),
            count_distinct(when(frame_class == "ticks", col("code"))).alias("codes"),
        )
    )


def compute_reconnect_gaps(frames: DataFrame) -> DataFrame:
    """Compute each feed session's gap or overlap with earlier sessions, omitting the first session.

    Trades in a `blind_ms` gap never reach the detector, and those in an overlap reach it twice.
    """
    sessions = frames.groupBy("session_id").agg(
        F.min("received_at").alias("opened_at"), F.max("received_at").alias("closed_at")
    )
    # All sessions share one constant key, which is split into blocks like any hot key if it has many rows.
    sessions = stage(sessions.withColumn("feed", lit(0)), "sessions")
    aggregates = {"heard_until": max_of("closed_at")}
    opened_ms, closed_ms, prev_closed_ms = map(
        unix_millis, ("opened_at", "closed_at", "heard_until")
    )
    return (
        with_running_totals(
            sessions,
            Grouping.measure(sessions, "feed"),
            ["opened_at", "session_id"],
            aggregates,
        )
        .filter(prev_closed_ms.isNotNull())
        .withColumn("blind_ms", greatest(opened_ms - prev_closed_ms, lit(0)))
        .withColumn(
            "overlap_ms", greatest(least(closed_ms, prev_closed_ms) - opened_ms, lit(0))
        )
        .select("session_id", "opened_at", "closed_at", "blind_ms", "overlap_ms")
    )


def find_outages(records: DataFrame, min_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Find gaps longer than `min_gap_ms` between consecutive records.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last record matter.
    Buckets are compared within bounded periods, then periods with each other, which avoids a global sort.
    """
    width_us = min_gap_ms * 1000
    timestamp_us = unix_micros("record_ts")
    buckets = records.groupBy(floor_div(timestamp_us, width_us).alias("cell"))
    spans = buckets.agg(
        F.min(timestamp_us).alias("first"), F.max(timestamp_us).alias("last")
    )
    gaps, max_buckets = None, 2**64 // width_us
    while max_buckets > 1:
        # Centre the periods on the epoch so that a single top-level period covers the full timestamp range.
        spans = spans.withColumn(
            "cell", floor_div(col("cell") + _CELLS_PER_PERIOD // 2, _CELLS_PER_PERIOD)
        )
        level_gaps = spans.select(
            lag("last")
            .over(Window.partitionBy("cell").orderBy("first"))
            .alias("before"),
            "first",
        )
        gaps = level_gaps if gaps is None else gaps.unionByName(level_gaps)
        spans = spans.groupBy("cell").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        max_buckets = 4 * max_buckets // _CELLS_PER_PERIOD
    return gaps.filter(col("first") > try_add("before", lit(width_us))).select(
        timestamp_micros("before").alias("last_before"),
        timestamp_micros("first").alias("first_after"),
        floor_div(try_subtract("first", "before"), 1000).alias("gap_ms"),
    )


def aggregate_by_minute(records: DataFrame) -> DataFrame:
    """Count a topic's records, bytes and distinct keys per UTC minute, the interval one landed file covers."""
    value_bytes = coalesce(octet_length("record_value"), lit(0)).cast("long")
    return records.groupBy(
        truncate_timestamp("record_ts", MINUTE_MS).alias("minute_start")
    ).agg(
        count("*").alias("records"),
        count_if(col("record_value").isNull()).alias("null_values"),
        F.sum(value_bytes).alias("value_bytes"),
        F.max(value_bytes).alias("max_bytes"),
        count_distinct("record_key").alias("record_keys"),
    )


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Summarize each landed file: save time, size, invalid lines, and the code count and time range of valid lines."""

    def null_if_invalid(name: str) -> Column:
        return when(col("reason").isNull(), col(name))

    return (
        decode_messages(lines, "line_text")
        .groupBy("file_name")
        .agg(
            parse_file_timestamp("file_name").alias("saved_at"),
            count("*").alias("line_count"),
            count("reason").alias("bad_lines"),
            count_distinct(null_if_invalid("code")).alias("codes"),
            F.min(null_if_invalid("raw_timestamp")).alias("first_ms"),
            F.max(null_if_invalid("raw_timestamp")).alias("last_ms"),
            F.sum(octet_length("line_text") + 1).alias("file_bytes"),
        )
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile the observed message schema: frequency and first and last occurrence per field and JSON type."""
    objects = with_json_document(records, "record_value").filter("is_object")
    fields = objects.select("record_ts", "document").lateralJoin(
        records.sparkSession.tvf.variant_explode_outer(col("document").outer())
    )
    # Each object has exactly one field at position 0, or one null row if empty, so the same pass can count objects.
    profile = fields.groupBy(
        col("key").alias("field_name"), json_type("value").alias("json_type")
    ).agg(
        count("*").alias("records"),
        count_if(coalesce("pos", lit(0)) == 0).alias("objects"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )
    profile = stage(profile, "field-profile")
    share = col("records") / profile.agg(F.sum("objects")).scalar()
    named_fields = profile.filter(col("field_name").isNotNull())
    return named_fields.select(
        "field_name",
        "json_type",
        "records",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def reconcile_topics(raw: DataFrame, narrow: DataFrame) -> DataFrame:
    """Find ticks that are missing or duplicated in either topic, within the time range both still retain."""
    start_times = [
        topic.agg(F.min(unix_micros("record_ts"))).scalar() for topic in (raw, narrow)
    ]
    raw_ticks = filter_accepted(decode_messages(raw, "record_value")).select(
        *TICK_KEY_COLUMNS, lit(True).alias("is_raw")
    )
    narrow_ticks = filter_accepted(decode_narrow(narrow)).select(
        *TICK_KEY_COLUMNS, lit(False).alias("is_raw")
    )
    raw_copies = col("raw_copies")
    narrow_copies = col("narrow_copies")
    status = (
        when(raw_copies == 0, "missing_raw")
        .when(narrow_copies == 0, "missing_narrow")
        .otherwise("repeated")
    )
    return (
        raw_ticks.unionByName(narrow_ticks)
        .filter(col("raw_timestamp") >= ceil_div(greatest(*start_times), 1000))
        .groupBy(*TICK_KEY_COLUMNS)
        .agg(
            count_if("is_raw").alias("raw_copies"),
            count_if(~col("is_raw")).alias("narrow_copies"),
        )
        .filter((raw_copies != 1) | (narrow_copies != 1))
        .withColumn("status", status)
    )


def audit_partition_assignment(records: DataFrame, markets: DataFrame) -> DataFrame:
    """Check each narrow record's partition and key against its code, and summarize the findings per partition."""
    decoded = with_listing(
        with_json_fields(records, "record_value", {"code": STRING}), markets
    )
    finding = (
        when(col("code").isNull(), "unreadable")
        .when(~col("is_listed"), "unlisted")
        .when(col("partition_no") != col("listed_partition"), "misplaced")
        .when(~col("record_key").eqNullSafe(col("code").cast("binary")), "wrong_key")
        .otherwise("ok")
    )
    return (
        decoded.groupBy("partition_no", finding.alias("finding"))
        .agg(
            count("*").alias("records"),
            count_distinct("code").alias("codes"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
        .withColumn("share", col("records") / records.agg(count("*")).scalar())
    )
