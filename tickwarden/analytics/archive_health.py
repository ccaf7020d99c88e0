"""Data quality reports for the tick archive: duplicates, late arrivals, invalid values and warm-up."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    struct,
    try_add,
    try_subtract,
    when,
)

from tickwarden.detector.rules import Limits
from tickwarden.functions.numbers import is_finite, max_of
from tickwarden.functions.times import MINUTE_MS, utc_date, to_second_timestamp
from tickwarden.operators.blocks import with_running_totals
from tickwarden.operators.grouping import Grouping
from tickwarden.sources.ticks import (
    TICK_KEY_COLUMNS,
    is_valid_tick,
    filter_timestamped_ticks,
    filter_valid_ticks,
    with_listing,
)


def deduplicate_ticks(archive: DataFrame) -> DataFrame:
    """Return one row per distinct tick, with its first and last `seq` and its occurrence count (`copies`)."""
    return (
        filter_timestamped_ticks(archive)
        .groupBy(*TICK_KEY_COLUMNS)
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("copies"),
        )
        .select("seq", *TICK_KEY_COLUMNS, "last_seq", "copies")
    )


def compute_lateness(archive: DataFrame) -> DataFrame:
    """Summarize out-of-order arrivals per code. A row's delay is its lag behind the running maximum event time."""
    ticks = archive.select("seq", "code", "raw_timestamp").dropna()
    ticks_with_max = with_running_totals(
        ticks,
        Grouping.measure(archive, "code"),
        ["seq"],
        {"newest": max_of("raw_timestamp")},
    )
    event_ms = col("raw_timestamp")
    max_event_ms = col("newest")
    # Bitwise NOT reverses the `seq` order, so max() picks the longest delay and breaks ties by lowest `seq`.
    sort_key = struct(
        try_subtract(max_event_ms, event_ms).alias("delay"),
        bitwise_not("seq").alias("reversed_seq"),
    )
    return (
        ticks_with_max.groupBy("code")
        .agg(
            count("*").alias("ticks"),
            count_if(event_ms < max_event_ms).alias("late"),
            count_if(event_ms == max_event_ms).alias("tied"),
            count_if(try_add(event_ms, lit(MINUTE_MS)) < max_event_ms).alias(
                "late_over_minute"
            ),
            F.max(when(event_ms < max_event_ms, sort_key)).alias("worst"),
        )
        .withColumns(
            {
                "max_delay_ms": col("worst.delay"),
                "worst_seq": bitwise_not("worst.reversed_seq"),
            }
        )
        .drop("worst")
    )


def compute_daily_quality(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check per UTC day. Checks are independent, so a row may fail several."""
    event_ms = col("raw_timestamp")
    tick_ts = col("tick_ts")
    timestamps_match = coalesce(
        tick_ts == to_second_timestamp(event_ms), event_ms.isNull() & tick_ts.isNull()
    )
    checks = {
        "null_code": col("code").isNull(),
        "unlisted_code": col("code").isNotNull() & ~col("is_listed"),
        "bad_price": ~is_finite("trade_price"),
        "bad_volume": ~is_finite("trade_volume"),
        "nonpositive_price": is_finite("trade_price") & (col("trade_price") <= 0),
        "nonpositive_volume": is_finite("trade_volume") & (col("trade_volume") <= 0),
        "time_mismatch": ~timestamps_match,
        "usable": is_valid_tick(),
    }
    return (
        with_listing(archive, markets)
        .groupBy(utc_date(event_ms).alias("trade_date"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items())
        )
    )


def summarize_warm_up(
    archive: DataFrame, markets: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return the evaluated tick count, first evaluated `seq` and warm-up duration for each traded or listed code."""
    ticks = filter_valid_ticks(archive)
    buffer_size = limits.buffer_size
    # Spark pushes the row_number limit down to each input partition, before the shuffle.
    ranked_ticks = ticks.withColumn(
        "place", row_number().over(Window.partitionBy("code").orderBy("seq"))
    )
    is_first = col("place") == 1
    is_first_evaluated = col("place") == buffer_size + 1
    warm_up_stats = (
        ranked_ticks.filter(col("place") <= buffer_size + 1)
        .groupBy("code")
        .agg(
            F.max(when(is_first_evaluated, col("seq"))).alias("first_judged_seq"),
            try_subtract(
                F.max(when(is_first_evaluated, col("raw_timestamp"))),
                F.max(when(is_first, col("raw_timestamp"))),
            ).alias("warmup_ms"),
        )
    )
    tick_count = coalesce("count", lit(0))
    return (
        ticks.groupBy("code")
        .count()
        .join(warm_up_stats, "code")
        .join(markets.select("code", lit(True).alias("listed")), "code", "full")
        .select(
            "code",
            coalesce("listed", lit(False)).alias("listed"),
            tick_count.alias("ticks"),
            greatest(tick_count - buffer_size, lit(0)).alias("judged"),
            "first_judged_seq",
            "warmup_ms",
        )
    )
