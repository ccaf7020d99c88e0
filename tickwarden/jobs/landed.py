"""Batch jobs over landed JSON Lines files: alert replay, compaction and archive backfill.

Each job adds invalid lines to `<output>/quarantine`, skipping files that earlier runs already recorded there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tickwarden.detector.batch import detect_alerts
from tickwarden.detector.rules import Limits
from tickwarden.functions.times import day_bucket, utc_date, to_second_timestamp
from tickwarden.sources.landed import read_landed
from tickwarden.sources.tables import enforce_schema
from tickwarden.sources.ticks import (
    TICK_KEY_COLUMNS,
    filter_accepted,
    decode_messages,
    rejected,
)
from tickwarden.storage.scratch import stage
from tickwarden.storage.tables import AppendTable, VersionedTable, get_partition_values


def replay_landed(
    spark: SparkSession, landing_dir: str, output: str, limits: Limits = Limits()
) -> DataFrame:
    """Recompute alerts from the landed ticks, then overwrite and return the alert table.

    Files do not preserve arrival order, so ticks are evaluated in order of timestamp, price and volume.
    """
    ticks = _read_distinct_ticks(spark, landing_dir, output).select(*TICK_KEY_COLUMNS)
    alerts = VersionedTable(spark, f"{output}/alerts")
    alerts.replace(
        detect_alerts(ticks, ("raw_timestamp", "trade_price", "trade_volume"), limits)
    )
    return alerts.read()


def compact_landed(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Deduplicate the landed ticks, upsert them into a typed, date-partitioned table and return it.

    Affected partitions are rewritten from their existing and incoming ticks, so late-arriving ticks are merged
    in. A tick seen by several runs keeps the maximum `copies` count of any single run, which makes
    reruns idempotent.
    """
    table = VersionedTable(spark, f"{output}/ticks", partition_by="trade_date")
    trade_date = utc_date("raw_timestamp").alias("trade_date")
    is_new_table = table.latest() < 0

    def deduplicate(df: DataFrame) -> DataFrame:
        aggregates = F.max("copies").alias("copies"), F.min("message").alias("message")
        return table.in_few_files(
            df
            if is_new_table
            else df.groupBy(*TICK_KEY_COLUMNS, "trade_date").agg(*aggregates)
        )

    ticks = _read_distinct_ticks(
        spark, landing_dir, output, F.min("line_text").alias("message")
    )
    table.upsert(
        ticks.select(*TICK_KEY_COLUMNS, trade_date, "copies", "message"),
        deduplicate,
        table.latest() + 1,
    )
    return table.read()


def backfill_archive(archive: DataFrame, landing_dir: str, output: str) -> DataFrame:
    """Insert the landed ticks that are missing from `<output>/archive` and return that table.

    The first run initialises the table from `archive`. Each merge reads only the day partitions of the landed
    ticks and commits as an atomic append, so it is safe to interrupt and retry.
    """
    spark = archive.sparkSession
    target = AppendTable(spark, f"{output}/archive", partition_by="day_bucket")

    def with_archive_columns(df: DataFrame, origin: str) -> DataFrame:
        return df.withColumns(
            {"origin": lit(origin), "day_bucket": day_bucket("raw_timestamp")}
        )

    target.append(
        with_archive_columns(enforce_schema(archive, "tick_history"), "history"), 0
    )
    landed = with_archive_columns(
        _read_distinct_ticks(spark, landing_dir, output), "landed"
    )
    existing = target.read(buckets=get_partition_values(landed, "day_bucket"))
    # Deduplicate the existing keys first so that a frequently resent tick does not skew the join.
    missing = landed.join(
        existing.select(*TICK_KEY_COLUMNS).distinct(),
        list(TICK_KEY_COLUMNS),
        "left_anti",
    )
    inserts = missing.withColumns(
        {"seq": lit(None).cast("long"), "tick_ts": to_second_timestamp("raw_timestamp")}
    )
    target.append(inserts.select(*existing.columns), target.latest() + 1)
    return target.read().drop("day_bucket")


def _read_distinct_ticks(
    spark: SparkSession, landing_dir: str, output: str, *extra_aggregates: Column
) -> DataFrame:
    """Return distinct ticks with their `copies` count and quarantine invalid lines. Files are read and parsed once."""
    decoded = decode_messages(read_landed(spark, landing_dir), "line_text")
    bad_line = when(col("reason").isNotNull(), struct("file_name", "line_text")).alias(
        "bad_line"
    )
    counts = decoded.groupBy(*TICK_KEY_COLUMNS, "reason", bad_line).agg(
        count("*").alias("copies"), *extra_aggregates
    )
    counts = stage(counts, "landed-ticks")
    quarantine = VersionedTable(spark, f"{output}/quarantine")
    bad_lines = rejected(counts, "bad_line.*", "reason", "copies")
    known_files = (
        quarantine.read(if_new=bad_lines.schema).select("file_name").distinct()
    )
    new_lines = bad_lines.join(known_files, "file_name", "left_anti")
    quarantine.accumulate(new_lines, lambda df: df, quarantine.latest() + 1)
    return filter_accepted(counts).drop("bad_line")
