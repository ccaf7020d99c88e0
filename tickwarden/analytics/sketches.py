"""Approximate volume statistics from mergeable sketches, which need one or two scans and shuffle only summaries.

Ticks with a timestamp outside the supported date range are excluded from daily results but count in overall ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    xxhash64,
)

from tickwarden.detector.rules import Limits
from tickwarden.functions.times import utc_date
from tickwarden.operators.lookup import join_lookup
from tickwarden.sources.ticks import filter_timestamped_ticks, filter_valid_ticks
from tickwarden.storage.tables import VersionedTable

# A KLL sketch of this size has a rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2_048
# The rank error of `percentile_approx` is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000
# 2**14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch with this many counters has a count error below 0.3% of the rows.
_MAX_TRACKED_LOTS = 1_000


def store_volume_sketches(archive: DataFrame, output: str) -> DataFrame:
    """Write one volume quantile sketch per code and UTC day, and return the table of all stored days."""
    sketches = (
        filter_timestamped_ticks(archive)
        .groupBy("code", utc_date("raw_timestamp").alias("trade_date"))
        .agg(kll_sketch_agg_double("trade_volume", _KLL_SIZE).alias("sketch"))
    )
    table = VersionedTable(
        archive.sparkSession, f"{output}/volume_sketches", partition_by="trade_date"
    )
    table.replace_partitions(table.in_few_files(sketches))
    return table.read()


def estimate_volume_quantiles(
    daily_sketches: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Estimate each code's daily and overall (null `trade_date`) volume quantiles without reading the ticks."""
    overall = daily_sketches.groupBy("code").agg(
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    )
    probabilities = lit(list(quantiles))
    volumes = kll_sketch_get_quantile_double("sketch", probabilities)
    estimates = arrays_zip(probabilities.alias("quantile"), volumes.alias("volume"))
    return (
        daily_sketches.dropna(subset="trade_date")
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "code",
            "trade_date",
            kll_sketch_get_n_double("sketch").alias("ticks"),
            inline(estimates),
        )
        .select("code", "trade_date", "quantile", "ticks", "volume")
    )


def estimate_volume_spread(archive: DataFrame) -> DataFrame:
    """Estimate each code's median volume and the median absolute deviation from that estimate."""
    ticks = filter_valid_ticks(archive)
    median = percentile_approx("trade_volume", 0.5, _MEDIAN_ACCURACY)
    medians = ticks.groupBy("code").agg(median.alias("median_volume"))
    deviation = F.abs(col("trade_volume") - col("median_volume"))
    return (
        join_lookup(ticks, medians, ["code"])
        .groupBy("code")
        .agg(
            count("*").alias("ticks"),
            first("median_volume").alias("median_volume"),
            percentile_approx(deviation, 0.5, _MEDIAN_ACCURACY).alias("mad_volume"),
        )
    )


def estimate_distinct_counts(archive: DataFrame) -> DataFrame:
    """Estimate each code's daily and overall (null `trade_date`) counts of distinct prices and volumes."""
    source_columns = {
        "distinct_prices": "trade_price",
        "distinct_volumes": "trade_volume",
    }
    daily = (
        filter_timestamped_ticks(archive)
        .groupBy("code", utc_date("raw_timestamp").alias("trade_date"))
        .agg(
            count("*").alias("ticks"),
            *(
                hll_sketch_agg(xxhash64(column), _HLL_BITS).alias(name)
                for name, column in source_columns.items()
            ),
        )
    )
    estimates = daily.groupingSets(
        [["code", "trade_date"], ["code"]], "code", "trade_date"
    ).agg(
        F.sum("ticks").alias("ticks"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
        (grouping("trade_date") == 1).alias("is_all_days"),
    )
    return estimates.filter(col("is_all_days") | isnotnull("trade_date")).drop(
        "is_all_days"
    )


def find_frequent_lots(
    archive: DataFrame, min_share: float = 0.045, limits: Limits = Limits()
) -> DataFrame:
    """Find lot sizes estimated to make up at least `min_share` of a code's ticks, for codes that completed warm-up.

    Such lots can flatten the baseline and suppress volume alerts. The default is guaranteed to find
    every lot size with a share of at least 5% and none below 4%.
    """
    top_k = lit(int(1 / min_share) + 1)
    frequent_lots = call_function(
        "approx_top_k", col("trade_volume") + 0.0, top_k, lit(_MAX_TRACKED_LOTS)
    )
    return (
        filter_valid_ticks(archive)
        .groupBy("code")
        .agg(count("*").alias("ticks"), frequent_lots.alias("lots"))
        .filter(col("ticks") >= limits.buffer_size)
        .select("code", "ticks", inline("lots"))
        .filter(col("count") >= min_share * col("ticks"))
        .select(
            "code",
            col("item").alias("trade_volume"),
            "ticks",
            col("count").alias("lot_ticks"),
        )
    )
