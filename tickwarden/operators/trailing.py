"""Trailing statistics over each row's preceding rows, computed with window functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, log, row_number, when

from tickwarden.functions.exact_mean import split_high_low, mean_from_split_sums
from tickwarden.operators.blocks import with_lookback_columns
from tickwarden.operators.grouping import Grouping


def with_trailing_mean(
    df: DataFrame, window: WindowSpec, value_col: str, size: int, output_col: str
) -> DataFrame:
    """Add the mean of the preceding `size` values, or null if there are fewer. Use within `with_lookback_columns`."""
    frame = window.rowsBetween(-size, -1)
    high, low = split_high_low(col(value_col))
    temp_cols = {
        "_upper": F.sum(high).over(frame),
        "_lower": F.sum(low).over(frame),
        "_place": row_number().over(window),
    }
    mean = when(
        col("_place") > size, mean_from_split_sums(col("_upper"), col("_lower"), size)
    )
    return df.withColumns(temp_cols).withColumn(output_col, mean).drop(*temp_cols)


def compute_log_returns(
    trades: DataFrame, grouping: Grouping, order_by: Sequence[str]
) -> DataFrame:
    """Add `log_return`, log(price / previous price), to each trade and drop the first trade per key."""

    def add_log_return(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "log_return", log(col("trade_price") / lag("trade_price").over(window))
        )

    return with_lookback_columns(trades, grouping, order_by, 1, add_log_return).filter(
        col("log_return").isNotNull()
    )
