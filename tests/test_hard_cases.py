"""Tests for edge cases where a naive report implementation gives incorrect results."""

import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import collect_rows
from tickwarden.analytics import backtests, market, sketches
from tickwarden.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickwarden.jobs.landed import compact_landed
from tickwarden.operators.series_products import SLOTS_PER_SPAN
from tickwarden.storage.tables import VersionedTable


def create_archive_df(spark, trades: list[tuple]):
    schema = "seq bigint, code string, raw_timestamp bigint, trade_price double, trade_volume double"
    return spark.createDataFrame(
        [(seq, *trade) for seq, trade in enumerate(trades)], schema
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_identical_bars_have_zero_variance_regardless_of_row_order(spark, partitions):
    lot_sizes = {"KRW-A": [0.1, 0.2, 0.3], "KRW-B": [1e-9, 0.7, 1.1, 3e5, 0.3]}
    trades = [
        (code, minute * MINUTE_MS, 1.0, lot_size)
        for code in lot_sizes
        for minute in range(50)
        for lot_size in lot_sizes[code]
    ]
    trades += [(code, 50 * MINUTE_MS, 1.0, 1e8) for code in lot_sizes]
    random.Random(partitions).shuffle(trades)
    archive_df = create_archive_df(spark, trades).repartition(partitions)
    assert backtests.detect_bar_alerts(archive_df).count() == 0
    volumes = sorted(
        {
            bar["volume"]
            for bar in collect_rows(
                market.build_deterministic_bars(archive_df, MINUTE_MS)
            )
        }
    )
    assert volumes == pytest.approx([*map(sum, lot_sizes.values()), 1e8], rel=1e-15)


def test_correlation_is_numerically_stable_under_constant_drift(spark):
    rng = np.random.default_rng(1)
    hours = range(SLOTS_PER_SPAN - 20, SLOTS_PER_SPAN + 20)
    prices = {
        code: np.exp(np.cumsum(0.01 + 1e-10 * rng.normal(size=len(hours))))
        for code in "ABC"
    }
    trades = [
        (code, hour * HOUR_MS, float(price), 1.0)
        for code in prices
        for hour, price in zip(hours, prices[code])
    ]
    trades += [("D", hour * HOUR_MS, 2.0 ** (hour - hours[0]), 1.0) for hour in hours]
    actual = {
        (a, b): value
        for a, b, _, value in market.compute_return_correlations(
            create_archive_df(spark, trades)
        ).collect()
    }
    returns = {
        code: np.log(closes[1:] / closes[:-1]) for code, closes in prices.items()
    }
    expected = {
        (a, b): pytest.approx(np.corrcoef(returns[a], returns[b])[0, 1])
        for a, b in combinations(prices, 2)
    }
    assert actual == expected | {(code, "D"): None for code in prices}


def test_out_of_range_timestamp_counts_only_in_all_days_rollup(spark, tmp_path):
    archive_df = create_archive_df(
        spark, [("A", 0, 1.0, 1.0), ("A", 1_740_000_000 * 10**9, 2.0, 2.0)]
    )
    quantiles_df = sketches.estimate_volume_quantiles(
        sketches.store_volume_sketches(archive_df, str(tmp_path)), [0.5]
    )
    for report_df in (quantiles_df, sketches.estimate_distinct_counts(archive_df)):
        assert sorted(
            report_df.selectExpr("ticks", "string(trade_date)").collect()
        ) == [(1, "1970-01-01"), (2, None)]


def test_late_tick_is_merged_into_compacted_partition(spark, tmp_path):
    def write_landed_file(name: str, timestamps: list[int]) -> str:
        ticks = [
            {"code": "KRW-A", "trade_price": 1, "trade_volume": 1, "timestamp": ts}
            for ts in timestamps
        ]
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.json").write_text(
            "\n".join([*map(json.dumps, ticks), "no tick"])
        )
        return str(tmp_path / name)

    extreme_timestamps = [2**62, 10**15]
    first_dir = write_landed_file("first", [*range(100), *extreme_timestamps])
    second_dir = write_landed_file(
        "second", [DAY_MS, 100, *(ts + 1 for ts in extreme_timestamps)]
    )
    for landed_dir in (first_dir, second_dir, second_dir):
        ticks = (
            compact_landed(spark, landed_dir, f"{tmp_path}/output")
            .selectExpr("string(trade_date)", "copies")
            .collect()
        )
    assert sorted(Counter(day for day, _ in ticks).values()) == [1, 2, 2, 101]
    assert {copies for _, copies in ticks} == {1}
    quarantined_df = VersionedTable(spark, f"{tmp_path}/output/quarantine").read()
    assert sorted(quarantined_df.select("file_name", "copies").collect()) == [
        ("first.json", 1),
        ("second.json", 1),
    ]
