"""Edge-case tests for numeric, time and message column expressions."""

import math
import random
import struct
from datetime import date

import pytest
from pyspark.sql.functions import array, col

from tests.awkward_tables import from_epoch_ms
from tests.support import collect_rows
from tickwarden.functions import times
from tickwarden.functions.messages import notification_columns, format_shortest_double
from tickwarden.functions.numbers import ceil_div, floor_div, is_finite

LONGS = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**53 + 1, 2**63 - 1]


def evaluate_expression(spark, expression, values, value_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def test_integer_division_is_exact_across_int64_range(spark):
    assert evaluate_expression(spark, floor_div("x", 1000), LONGS, "bigint") == [
        value // 1000 for value in LONGS
    ]
    assert evaluate_expression(spark, ceil_div("x", 1000), LONGS, "bigint") == [
        -(-value // 1000) for value in LONGS
    ]


def test_is_finite_never_returns_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -0.0, 1.7e308]
    assert evaluate_expression(spark, is_finite("x"), values, "double") == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]


def test_utc_date_handles_day_boundaries_and_out_of_range_timestamps(spark):
    dates = evaluate_expression(
        spark, times.utc_date("x"), [-1, 0, times.DAY_MS - 1, None, 2**63 - 1], "bigint"
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None, None]


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [from_epoch_ms(-1), from_epoch_ms(1_738_555_506_007)]
    formatted = evaluate_expression(
        spark,
        array(times.format_iso_timestamp("x"), times.format_file_timestamp("x")),
        timestamps,
        "timestamp",
    )
    assert formatted == [
        ["1969-12-31T23:59:59.999Z", "19691231_235959"],
        ["2025-02-03T04:05:06.007Z", "20250203_040506"],
    ]


def test_iso_parsing_requires_timezone_and_valid_date(spark):
    expected_by_input = {
        "1970-01-01T00:00:01.500Z": from_epoch_ms(1_500),
        "1970-01-01T09:01+09:00": from_epoch_ms(60_000),
        "19700101T000002-0100": from_epoch_ms(3_602_000),
        "1970-01-01T00:00:01": None,
        "2025-02-30T00:00:00Z": None,
        "1738555506": None,
    }
    assert evaluate_expression(
        spark, times.parse_iso_timestamp(col("x")), expected_by_input, "string"
    ) == list(expected_by_input.values())


def test_double_formatting_matches_python_repr(spark):
    rng = random.Random(1)
    numbers = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(80_000))
        if math.isfinite(value)
    ]
    numbers += [
        round(rng.uniform(-1, 1), rng.randrange(1, 18)) * 10 ** rng.randrange(-6, 18)
        for _ in range(10_000)
    ]
    numbers += [
        float(f"{digit}e{power}") for digit in (1, 2, 9) for power in range(-324, 308)
    ]
    numbers += [2.0**power for power in range(-1074, 1024)] + [
        5e-324 * count for count in range(300)
    ]
    numbers += [
        math.nextafter(boundary, 0) for boundary in (1e-4, 1e-3, 1e7, 1e16, math.inf)
    ] + [-0.0]
    assert evaluate_expression(
        spark, format_shortest_double("x"), [*numbers, None], "double"
    ) == [*map(repr, numbers), None]


@pytest.mark.parametrize(
    ("alert_type", "label", "icon"),
    [
        ("price", "체결가", ":whale2:"),
        ("volume", "거래량", ":rotating_light:"),
        (None, "거래량", ":rotating_light:"),
    ],
)
def test_renders_chat_notification(spark, alert_type, label, icon):
    schema = "code string, trade_price double, trade_volume double, alert_type string, rate double, tick_ts timestamp"
    alert_df = spark.createDataFrame(
        [("KRW-%s", 87e6, 5e-05, alert_type, 2e23, from_epoch_ms(1_738_555_506_999))],
        schema,
    )
    assert alert_df.select(*notification_columns()).first() == (
        "Alert Bot",
        icon,
        f"*KRW-%s 종목 {label} 이상 감지*\n"
        "        - :calendar: 거래 일시: 2025-02-03 04:05:06\n"
        "        - :dollar: 체결가: 87000000.0\n"
        "        - :receipt: 거래량: 5e-05\n"
        f"        - :bar_chart: {label} 변화율: 2e+23",
    )
