"""Ordered per-key operations that spread a hot key across multiple tasks.

A key with too many rows is split into consecutive blocks. Block boundaries are sampled from the data by
hash, so blocks are balanced regardless of gaps in the ordering columns, and a recomputed task assigns each
row to the same block. Window functions then run per block, with either overlap rows (`with_lookback_columns`)
or the preceding blocks' totals (`with_running_totals`) providing the history before the block.

All operators in this module require the ordering columns to be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tickwarden.functions.numbers import PartialAggregate, sum_of
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup

BLOCK = "_block"
IS_OVERLAP = "_is_overlap"

# Keep blocks well below the hot key threshold so that hash partitioning balances them across tasks.
_BLOCKS_PER_HOT_KEY = 8
# Increase the block size rather than exceed this many blocks, which bounds the size of the boundary table.
_MAX_BLOCKS = 100_000
# Approximate ratio of block rows to overlap rows copied from the previous block.
_ROWS_PER_OVERLAP_ROW = 16
# Enough samples to keep the overlap near its target length, and therefore the blocks similar in size.
_APPROX_OVERLAP_SAMPLES = 32
# At most one row in this many is sampled.
_MIN_STRIDE = 4


def split_into_blocks(
    df: DataFrame,
    grouping: Grouping,
    order_cols: Sequence[str],
    overlap: int,
    *,
    roughly: bool = False,
) -> DataFrame:
    """Add `BLOCK`, a zero-based block index that increases with `order_cols` within each key.

    Each block also gets copies of at least `overlap` immediately preceding rows, flagged by `IS_OVERLAP`.
    With `roughly`, a smaller sample is used and that minimum is likely but not guaranteed.
    """
    block_rows = max(
        grouping.busy_rows // _BLOCKS_PER_HOT_KEY, grouping.total_rows // _MAX_BLOCKS
    )
    # Each sample is a row, so an overlap that spans N samples contains at least N rows.
    overlap_samples = min(overlap, _APPROX_OVERLAP_SAMPLES) if roughly else overlap
    overlap_rows = max(block_rows // _ROWS_PER_OVERLAP_ROW, overlap)
    stride = max(overlap_rows // overlap_samples, _MIN_STRIDE)
    samples_per_block = max(block_rows // stride, 2 * overlap_samples)
    # Allow twice the expected block count of the largest key. Any excess rows go into the last block.
    max_blocks_per_key = 2 * (
        grouping.largest_group // (samples_per_block * stride) + 1
    )

    # Boundaries alternate between the start of an overlap and the end of a block.
    sort_key_df = df.withColumn(
        "_place", struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    )
    rank = col("_rank")
    is_boundary = (rank % samples_per_block).isin(
        samples_per_block - overlap_samples, 0
    )
    boundaries_df = (
        _sample_and_rank(sort_key_df, grouping, stride)
        .filter(is_boundary & (rank <= max_blocks_per_key * samples_per_block))
        .groupBy(*grouping.keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
    return (
        _count_preceding_boundaries(
            join_lookup(sort_key_df, boundaries_df, grouping.keys, "left"),
            2 * max_blocks_per_key,
        )
        .withColumn(
            IS_OVERLAP,
            expr("explode(if(_passed % 2 = 1, array(false, true), array(false)))"),
        )
        .select(
            *df.columns,
            expr(f"_passed DIV 2 + int({IS_OVERLAP}) AS {BLOCK}"),
            IS_OVERLAP,
        )
    )


def with_lookback_columns(
    df: DataFrame,
    grouping: Grouping,
    order_cols: Sequence[str],
    lookback_rows: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `window_fn` to add window columns that depend on at most `lookback_rows` preceding rows."""
    if not grouping.needs_split:
        return window_fn(df, Window.partitionBy(*grouping.keys).orderBy(*order_cols))
    blocks_df = split_into_blocks(df, grouping, order_cols, overlap=lookback_rows)
    windowed_df = window_fn(
        blocks_df, Window.partitionBy(*grouping.keys, BLOCK).orderBy(*order_cols)
    )
    return windowed_df.filter(~col(IS_OVERLAP)).drop(BLOCK, IS_OVERLAP)


def with_running_totals(
    df: DataFrame,
    grouping: Grouping,
    order_cols: Sequence[str],
    totals: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Add running totals per key, excluding the current row. They are null on each key's first row."""
    aggregates = {name: total.aggregate(total.value) for name, total in totals.items()}
    if not grouping.needs_split:
        key_window = _preceding_rows_window(grouping.keys, order_cols)
        return df.withColumns(
            {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
        )

    block_keys = [*grouping.keys, BLOCK]
    blocks_df = split_into_blocks(df, grouping, order_cols, overlap=1).filter(
        ~col(IS_OVERLAP)
    )
    prior_blocks_window = _preceding_rows_window(grouping.keys, [BLOCK])
    in_block_window = _preceding_rows_window(block_keys, order_cols)
    block_totals_df = blocks_df.groupBy(*block_keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    prior_totals = struct(
        *(
            total.aggregate(name).over(prior_blocks_window).alias(name)
            for name, total in totals.items()
        )
    )
    running_totals = {
        name: total.combine(
            col("_carried")[name], aggregates[name].over(in_block_window)
        )
        for name, total in totals.items()
    }
    joined_df = blocks_df.join(
        block_totals_df.select(*block_keys, prior_totals.alias("_carried")), block_keys
    )
    return joined_df.withColumns(running_totals).select(*df.columns, *totals)


def with_row_number(
    df: DataFrame, grouping: Grouping, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 64-bit row number that starts at 1 for each key."""
    counted_df = with_running_totals(
        df, grouping, order_cols, {output_col: sum_of(lit(1))}
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_and_rank(df: DataFrame, grouping: Grouping, stride: int) -> DataFrame:
    """Sample about one in `stride` of each key's `_place` values and add a one-based `_rank`."""
    is_sampled = xxhash64(lit(grouping.total_rows), "_place") % stride == 0
    sample_df = df.filter(is_sampled).select(*grouping.keys, "_place")
    # A sample that is itself too large for one task is ranked block by block.
    sample_grouping = replace(
        grouping,
        total_rows=grouping.total_rows // stride,
        largest_group=grouping.largest_group // stride,
    )
    return with_row_number(
        sample_grouping.rereadable(sample_df), sample_grouping, ["_place"], "_rank"
    )


def _count_preceding_boundaries(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add `_passed`, the number of boundaries before the row's `_place`, by binary search of the sorted `_cuts`.

    The search is unrolled into projections rather than using a lambda, so generated code reads the array in place.
    """
    df = df.withColumn("_passed", lit(0))
    for step in (1 << level for level in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            "_passed",
            expr(f"_passed + if(get(_cuts, _passed + {step - 1}) < _place, {step}, 0)"),
        )
    return df
