"""Formatting of chat notifications for alerts."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    reflect,
    regexp_replace,
    when,
)

from tickwarden.functions.times import format_utc_timestamp

# Chat message template. Labels: trade price, trade volume. Lines: headline, trade time, price, volume, rate of change.
USERNAME = "Alert Bot"
PRICE_LABEL, PRICE_ICON = "체결가", ":whale2:"
VOLUME_LABEL = "거래량"
VOLUME_ICON = ":rotating_light:"
MESSAGE_LINES = (
    "*{code} 종목 {label} 이상 감지*",
    "- :calendar: 거래 일시: {traded_at}",
    "- :dollar: 체결가: {price}",
    "- :receipt: 거래량: {volume}",
    "- :bar_chart: {label} 변화율: {rate}",
)
_LINE_BREAK = "\n" + " " * 8
_OVERFLOW_RATE_TEXT = "±inf"
# Before Java 19, the JVM does not always format a double in its shortest form; Spark's JSON library does.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"


def format_shortest_double(col_name: str) -> Column:
    """Format a finite double as its shortest round-trip string, in scientific notation below 0.0001 and from 1e16."""
    value = col(col_name)
    magnitude = F.abs(col_name)
    formatted = reflect(lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), value)
    fixed_point = regexp_replace(
        formatted.cast("decimal(38, 21)").cast("string"), r"(?<!\.)0+$", ""
    )
    # The formatter emits at least two digits, which is one too many for a few of the smallest doubles.
    one_digit = format_string("%.0e", value)
    scientific = when(one_digit.cast("double") == value, one_digit).otherwise(formatted)
    for pattern, replacement in ((r"E(\d)", "e+$1"), (r"E-(\d)$", "e-0$1"), ("E", "e")):
        scientific = regexp_replace(scientific, pattern, replacement)
    return (
        when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), formatted)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(value.isNotNull(), scientific)
    )


def notification_columns() -> list[Column]:
    """Build an alert's `username`, `icon_emoji` and `message`. Types other than "price" are formatted as volume alerts."""
    is_price = col("alert_type") == "price"
    values = {
        "code": col("code"),
        "label": when(is_price, PRICE_LABEL).otherwise(VOLUME_LABEL),
        "traded_at": format_utc_timestamp("tick_ts"),
        "price": format_shortest_double("trade_price"),
        "volume": format_shortest_double("trade_volume"),
        "rate": coalesce(format_shortest_double("rate"), lit(_OVERFLOW_RATE_TEXT)),
    }
    # Parse the template once here; `format_string` would reparse it for every row.
    fields = Formatter().parse(_LINE_BREAK.join(MESSAGE_LINES))
    parts = [
        part
        for literal, name, *_ in fields
        for part in (lit(literal), values[name] if name else lit(""))
    ]
    return [
        lit(USERNAME).alias("username"),
        when(is_price, PRICE_ICON).otherwise(VOLUME_ICON).alias("icon_emoji"),
        concat_ws("", *parts).alias("message"),
    ]
