"""Deduplicate ticks resent by producer retries before they reach the detector's buffers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickwarden.sources.ticks import (
    TICK_KEY_COLUMNS,
    decode_narrow,
    filter_timestamped_ticks,
)
from tickwarden.sources.topics import RECORD_ORDER
from tickwarden.storage.tables import AppendTable, VersionedTable, cached
from tickwarden.streaming.job import TRIGGER_EVERY_MINUTE, Stage, StreamJob
from tickwarden.streaming.live_table import (
    DAY,
    bucket_and_sort_by_time,
    stored_alongside,
)

_TICK_SCHEMA = (
    "code string, trade_price double, trade_volume double, raw_timestamp bigint"
)
_PASSED_SCHEMA = f"partition_no int, record_offset bigint, {_TICK_SCHEMA}"
_PASSED_COLUMNS = (
    "partition_no",
    "record_offset",
    "code",
    "trade_price",
    "trade_volume",
    "raw_timestamp",
)


def dedup_job(records: DataFrame, output: str) -> StreamJob:
    """Deduplicate the narrow topic, keeping each tick's first record no matter how late its duplicates arrive.

    Without a watermark, streaming state would grow unbounded. Keys are stored in the `seen` table instead,
    and each micro-batch reads only the minutes that its own ticks fall in.
    """
    passed_table = _passed_table(records.sparkSession, output)
    seen_table = VersionedTable(
        records.sparkSession, f"{output}/seen", partition_by=DAY
    )

    def bucket_keys(ticks: DataFrame) -> DataFrame:
        return bucket_and_sort_by_time(ticks.select(*TICK_KEY_COLUMNS), "raw_timestamp")

    def append_new_ticks(batch: DataFrame, batch_id: int) -> None:
        if seen_table.has(batch_id):
            return
        deduped = batch.groupBy(*TICK_KEY_COLUMNS).agg(
            F.min(struct(*RECORD_ORDER)).alias("first")
        )
        with cached(deduped.select("first.*", *TICK_KEY_COLUMNS)) as deduped:
            seen_keys = stored_alongside(seen_table, bucket_keys(deduped), _TICK_SCHEMA)
            passed_table.append(
                deduped.join(seen_keys, list(TICK_KEY_COLUMNS), "left_anti").select(
                    *_PASSED_COLUMNS
                ),
                batch_id,
            )
        seen_table.accumulate(
            bucket_keys(passed_table.read_batch(batch_id)), bucket_keys, batch_id
        )

    ticks = filter_timestamped_ticks(decode_narrow(records)).select(
        *RECORD_ORDER, *TICK_KEY_COLUMNS
    )
    stage = Stage(
        "dedup", ticks.writeStream.foreachBatch(append_new_ticks), TRIGGER_EVERY_MINUTE
    )
    return StreamJob(records.sparkSession, [stage])


def read_passed(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated ticks, each with the partition and offset of its first record."""
    return _passed_table(spark, output).read(if_new=_PASSED_SCHEMA)


def _passed_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/passed")
