"""Aggregates over the time ranges before and after each timestamp, with runtime linear in the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, explode, lit, pmod, when

from tickwarden.functions.numbers import PartialAggregate, floor_div
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

BEFORE = "before"
AFTER = "after"

# Bucket offset at which a row is replicated, so that it falls before or after the target bucket's own rows.
_CELL_SHIFT = {BEFORE: 1, AFTER: -1}


def aggregate_time_ranges(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    aggregates: Mapping[str, PartialAggregate],
    sides: Sequence[str],
    at: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and distinct integer `time_col`, with each aggregate at and around that timestamp.

    For an aggregate `x` at time t, `x_before` covers [t - width, t) and `x_after` covers (t, t + width];
    they are null where the range is empty. If `at`, a subset of the input, is given, the aggregates are
    added to only those rows, and input rows far from all of them are filtered out before any shuffle.

    A range frame would recompute the whole range for every row, in one task per key. Instead, time is
    split into buckets of `width`, so each range is a suffix of one bucket plus a prefix of the next:
    two running aggregates. Rows are pre-aggregated by timestamp, so a bucket holds at most `width` rows.
    """
    agg_exprs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    shift = col("_shift")
    exploded_shifts = explode(lit([0, *(_CELL_SHIFT[side] for side in sides)]))
    bucket = floor_div(time_col, width)
    if at is None:
        replicated_df = (
            df.groupBy(*keys, time_col)
            .agg(*agg_exprs)
            .withColumn("_shift", exploded_shifts)
        )
    else:
        at = stage(at, "instants")
        buckets_df = at.withColumn("_shift", exploded_shifts).select(
            *keys, (bucket - shift).alias("_cell"), shift
        )
        matched_df = join_lookup(
            df.withColumn("_cell", bucket), buckets_df.distinct(), [*keys, "_cell"]
        )
        replicated_df = matched_df.groupBy(*keys, time_col, "_shift").agg(*agg_exprs)

    bucket_window = Window.partitionBy(*keys, "_cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = bucket_window.orderBy("_phase", "_shift")
    desc_window = bucket_window.orderBy(desc("_phase"), desc("_shift"))
    windows_by_side = {
        BEFORE: (asc_window, desc_window),
        AFTER: (desc_window, asc_window),
    }

    def accumulate(name: str, bucket_offset: int, frame: WindowSpec) -> Column:
        return (
            aggregates[name]
            .aggregate(when(shift == bucket_offset, col(name)))
            .over(frame)
        )

    range_cols = {}
    for side in sides:
        current_window, adjacent_window = windows_by_side[side]
        for name, agg in aggregates.items():
            range_cols[f"{name}_{side}"] = agg.combine(
                accumulate(name, 0, current_window),
                accumulate(name, _CELL_SHIFT[side], adjacent_window),
            )
    result_df = (
        replicated_df.withColumns(
            {"_cell": bucket + shift, "_phase": pmod(time_col, lit(width))}
        )
        .withColumns(range_cols)
        .filter(shift == 0)
        .drop("_shift", "_cell", "_phase")
    )
    return result_df if at is None else at.join(result_df, [*keys, time_col])
