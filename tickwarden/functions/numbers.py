"""Numeric expressions shared by the rules and the reports."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# Upper quartile of the standard normal distribution; puts a median absolute deviation on the z-score scale.
ROBUST_SCALE = 0.6745


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(*col_names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never null, and supports Parquet predicate pushdown."""
    predicates = (
        f"`{name}` IS NOT NULL AND `{name}` > double('-inf') AND `{name}` < double('inf')"
        for name in col_names
    )
    return expr(" AND ".join(predicates))


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ceil_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) + (value % divisor > 0).cast(
        "long"
    )


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percent change from `base` to `value`, or null if `base` is 0."""
    value, base = as_column(value), as_column(base)
    return try_divide(value - base, base) * 100


def robust_score(
    value: Column | str, median: Column | str, mad: Column | str
) -> Column:
    """Return the modified z-score of a value, or 0 if the median absolute deviation is 0."""
    value = as_column(value)
    median = as_column(median)
    mad = as_column(mad)
    return when(mad == 0, 0.0).otherwise(ROBUST_SCALE * (value - median) / mad)


class PartialAggregate(NamedTuple):
    """A mergeable aggregate: `aggregate` reduces many values, and `combine` merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> PartialAggregate:
    """Build a partial aggregate for the sum of the non-null values."""
    return PartialAggregate(
        as_column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_of(value: Column | str) -> PartialAggregate:
    """Build a partial aggregate for the minimum non-null value."""
    return PartialAggregate(as_column(value), F.min, least)


def max_of(value: Column | str) -> PartialAggregate:
    """Build a partial aggregate for the maximum non-null value."""
    return PartialAggregate(as_column(value), F.max, greatest)
