"""Skew-aware joins against lookup tables that have few rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tickwarden import settings
from tickwarden.operators.grouping import Grouping
from tickwarden.storage.scratch import stage, stage_and_measure

# A key outside the N most frequent holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000
_STREAM_SALTS = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    The lookup is materialized once, then broadcast if it is small enough. Otherwise it is shuffled: only its
    hot-key rows are replicated per salt, and input partitions are assigned to a key's salts round-robin.
    Detecting hot keys takes an extra scan of the join keys, unless `key_rows` names a lookup column with
    the row count per key. Streaming input cannot be counted up front, so all of its keys are salted.
    """
    spark = df.sparkSession
    lookup_df, size_bytes = stage_and_measure(lookup_df, "lookup")
    if size_bytes <= settings.max_broadcast_bytes(spark):
        return df.join(broadcast(lookup_df), list(keys), how)
    if df.isStreaming:
        df, lookup_df = (
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (df, lookup_df)
        )
    else:
        counts = (
            lookup_df.select(*keys, col(key_rows).alias("count"))
            if key_rows
            else df.groupBy(*keys).count()
        )
        hot_keys = _find_hot_keys(counts, keys)
        if hot_keys.isEmpty():
            return df.join(lookup_df, list(keys), how)
        df, lookup_df = (
            side.join(broadcast(hot_keys), list(keys), "left")
            for side in (df, lookup_df)
        )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose `count` is too large for one task, with the number of `_salts` each needs."""
    num_salts = ceil(col("count") / settings.max_group_rows(counts.sparkSession)).cast(
        "int"
    )
    hot_keys = (
        counts.select(*keys, num_salts.alias("_salts")).filter("_salts > 1").distinct()
    )
    return stage(hot_keys.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS), "busy-keys")


def with_key_aggregates(
    df: DataFrame, grouping: Grouping, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row, using a window for small groups and a lookup join otherwise.

    The lookup join reads the input twice; see `Grouping.rereadable`.
    """
    if not grouping.needs_split:
        key_window = Window.partitionBy(*grouping.keys)
        return df.withColumns(
            {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
        )
    agg_df = df.groupBy(*grouping.keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_lookup(df, agg_df, grouping.keys)
