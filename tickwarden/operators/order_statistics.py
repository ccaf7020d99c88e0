"""Exact medians, percentiles and other order statistics per key, without sorting or shuffling a hot key.

A hot key is aggregated into a histogram whose bins store their count, minimum and maximum. The
statistic is computed on the histogram, which flags the bins the result depends on. Each further
scan refines only those bins, until none is unresolved and the result is exact. This takes two
scans for millions of rows per key and about four for trillions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.operators.arrow_batches import append_columns
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

# The initial histogram is logarithmic, so it suits any scale and has at most 270,000 bins over all doubles.
_BINS_PER_DOUBLING = 64
_MIN_SUB_BINS = 16
# A cutoff based on estimates can still move, so this many bins on either side of it are also refined.
_MARGIN_BINS = 4


@dataclass(frozen=True)
class Histogram:
    """One key's values in ascending bins: bin `i` holds `rows[i]` values from `low[i]` to `high[i]`.

    Results are approximate while any bin flagged as `consulted` holds more than one distinct value.
    """

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    consulted: np.ndarray

    @classmethod
    def of_cells(
        cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray
    ) -> "Histogram":
        """Build a histogram from non-overlapping bins given in any order."""
        sort_indices = np.argsort(low)
        return cls(
            low[sort_indices],
            high[sort_indices],
            counts[sort_indices],
            np.zeros(len(counts), bool),
        )

    @classmethod
    def of_values(cls, values: np.ndarray) -> "Histogram":
        """Build an exact histogram with one bin per distinct value."""
        distinct, counts = np.unique(values, return_counts=True)
        return cls(distinct, distinct, counts, np.zeros(len(counts), bool))

    @property
    def size(self) -> int:
        """The number of values."""
        return int(self.rows.sum())

    def at_rank(self, rank: int) -> float | int:
        """Return the value at a 1-based ascending rank. Duplicates count separately."""
        bin_index = np.searchsorted(np.cumsum(self.rows), rank)
        self.consulted[bin_index] = True
        return self.low[bin_index].item()

    def at_percentile(self, percent: int) -> float | int:
        """Return the nearest-rank percentile: the smallest value with at least `percent`% of values at or below it."""
        return self.at_rank(max(1, (self.size * percent + 99) // 100))

    def median_and_mad(self) -> tuple[float, float]:
        """Return the median and median absolute deviation; each averages the middle two values for an even count."""
        lower, upper = self._median_bounds(self.low, self.high)
        min_deviation = np.maximum(np.maximum(self.low - upper, lower - self.high), 0)
        max_deviation = np.maximum(self.high - lower, upper - self.low)
        return _midpoint(lower, upper), _midpoint(
            *self._median_bounds(min_deviation, max_deviation)
        )

    def without_lowest(
        self, is_too_low: Callable[[np.ndarray], np.ndarray]
    ) -> "Histogram":
        """Drop the values matching `is_too_low`, a predicate that holds for all values below some cutoff."""
        cutoff = np.count_nonzero(is_too_low(self.high))
        return self._cut(cutoff, slice(cutoff, None))

    def without_highest(
        self, is_too_high: Callable[[np.ndarray], np.ndarray]
    ) -> "Histogram":
        """Drop the values matching `is_too_high`, a predicate that holds for all values above some cutoff."""
        cutoff = np.count_nonzero(~is_too_high(self.low))
        return self._cut(cutoff, slice(cutoff))

    def pieces_wanted(self, budget: int) -> np.ndarray:
        """Return the number of sub-bins per bin, about `budget` in total; all 0 once the results are exact."""
        unresolved_counts = self.rows * (self.consulted & (self.low < self.high))
        num_sub_bins = np.ceil(
            unresolved_counts * (budget / max(unresolved_counts.sum(), 1))
        ).astype(np.int64)
        return np.where(
            unresolved_counts > 0, np.maximum(num_sub_bins, _MIN_SUB_BINS), 0
        )

    def _cut(self, cutoff: int, bin_slice: slice) -> "Histogram":
        self.consulted[max(cutoff - _MARGIN_BINS, 0) : cutoff + _MARGIN_BINS] = True
        # NumPy slices are views, so `consulted` flags set on the slice also update the parent histogram.
        return Histogram(
            self.low[bin_slice],
            self.high[bin_slice],
            self.rows[bin_slice],
            self.consulted[bin_slice],
        )

    def _median_bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[float, float]:
        """Return bounds on the median of a quantity that ranges from `low` to `high` in each bin."""
        middle_ranks = [(self.size + 1) // 2, self.size // 2 + 1]

        def get_middle_values(values: np.ndarray) -> np.ndarray:
            sort_indices = np.argsort(values, kind="stable")
            return values[
                sort_indices[
                    np.searchsorted(np.cumsum(self.rows[sort_indices]), middle_ranks)
                ]
            ]

        lower = get_middle_values(low)
        upper = get_middle_values(high)
        self.consulted[(high >= lower[0]) & (low <= upper[1])] = True
        return _midpoint(*lower), _midpoint(*upper)


def _midpoint(a: float, b: float) -> float:
    return float(a if a == b else a / 2 + b / 2)


def order_statistics(
    df: DataFrame,
    grouping: Grouping,
    value_col: str,
    stats_fn: Callable[[Histogram], Sequence],
    stats_ddl: str,
) -> DataFrame:
    """Compute the exact `stats_ddl` fields per key with `stats_fn`. `value_col` must be numeric, never null or NaN."""
    keys = list(grouping.keys)
    budget = grouping.busy_rows
    values_df = df.select(*keys, col(value_col).alias("_value"))
    *key_fields, value_field = values_df.schema
    dtype = value_field.dataType.simpleString()
    added_schema = StructType.fromDDL(
        f"{stats_ddl}, _low {dtype}, _high {dtype}, _rows bigint, _pieces bigint"
    )
    output_schema = StructType([*key_fields, *added_schema]).toNullable()
    added_arrow_schema = to_arrow_schema(added_schema)
    output_arrow_schema = to_arrow_schema(output_schema)
    stat_cols = [name for name in added_schema.names if not name.startswith("_")]

    def compute_stats_or_bins(group: pa.Table) -> pa.Table:
        if "_value" in group.column_names:
            hist = Histogram.of_values(group["_value"].to_numpy())
        else:
            hist = Histogram.of_cells(
                *(group[name].to_numpy() for name in ("_low", "_high", "_rows"))
            )
        columns = {
            name: [stat] for name, stat in zip(stat_cols, stats_fn(hist), strict=True)
        }
        num_sub_bins = hist.pieces_wanted(budget)
        num_rows = 1
        if num_sub_bins.any():
            columns = {
                "_low": hist.low,
                "_high": hist.high,
                "_rows": hist.rows,
                "_pieces": num_sub_bins,
            }
            num_rows = len(num_sub_bins)
        key_batch = group.select(keys).to_batches()[0].take(np.zeros(num_rows, int))
        return pa.Table.from_batches(
            [append_columns(key_batch, added_arrow_schema, columns)]
        ).cast(output_arrow_schema)

    def evaluate_groups(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).applyInArrow(
            compute_stats_or_bins, output_schema
        )

    if not grouping.needs_split:
        return evaluate_groups(values_df).select(*keys, *stat_cols)

    values_df = values_df.withColumn("_magnitude", _log_scale_bin("_value"))
    bins_df = _build_histogram(values_df, keys, "_magnitude")
    result_df = None
    while True:
        evaluated_df = stage(evaluate_groups(bins_df), "histogram")
        resolved_df = evaluated_df.where(isnull("_rows")).select(*keys, *stat_cols)
        result_df = (
            resolved_df if result_df is None else result_df.unionByName(resolved_df)
        )
        unresolved_bins = evaluated_df.where(col("_pieces") > 0).drop(*stat_cols)
        if unresolved_bins.isEmpty():
            return result_df
        unchanged_bins = evaluated_df.where(col("_pieces") == 0).select(
            *bins_df.columns
        )
        bins_df = unchanged_bins.unionByName(
            _refine_bins(values_df, keys, unresolved_bins)
        )


def _log_scale_bin(column: str) -> Column:
    """Return the bin ID in the initial histogram. The offset keeps negative and positive bins from colliding."""
    return expr(
        f"coalesce(signum({column}) * (floor({_BINS_PER_DOUBLING} * log2(abs(double({column})))) + 1e6), 0)"
    )


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], *bin_cols: Column | str
) -> DataFrame:
    bin_stats = struct(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_rows"),
    )
    return (
        values_df.groupBy(*keys, *bin_cols)
        .agg(bin_stats.alias("_cell"))
        .select(*keys, "_cell.*")
    )


def _refine_bins(
    values_df: DataFrame, keys: Sequence[str], bins_df: DataFrame
) -> DataFrame:
    """Split each bin into its distinct values if it has few enough rows, otherwise into equal-width sub-bins."""
    lookup_df = bins_df.withColumn("_magnitude", _log_scale_bin("_low"))
    matched_df = join_lookup(values_df, lookup_df, [*keys, "_magnitude"]).where(
        "_value BETWEEN _low AND _high"
    )
    sub_bin = expr(
        "if(_rows <= _pieces, _value, floor((_value - _low) / (_high - _low) * _pieces))"
    )
    return _build_histogram(matched_df, keys, "_low", sub_bin)
