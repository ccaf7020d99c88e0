"""Verify that sketches stay within their documented error bounds on inputs large enough to force approximation."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.awkward_tables import START_EPOCH_MS, write_table
from tests.plan_checks import PLANS
from tests.support import collect_rows
from tickwarden.functions.times import DAY_MS

TICKS_PER_CODE = 30_000


@pytest.fixture(scope="module")
def ticks() -> pd.DataFrame:
    rng = np.random.default_rng(9)
    lognormal_volumes = rng.lognormal(0, 2, TICKS_PER_CODE)
    lot_sizes = rng.choice(
        [0.0, -0.0, 5.0, 7.0, math.nan],
        TICKS_PER_CODE,
        p=[0.03, 0.03, 0.3, 0.035, 0.605],
    )
    volumes = {
        "spread": lognormal_volumes,
        "lots": np.where(np.isnan(lot_sizes), lognormal_volumes, lot_sizes),
        "few": [2.0] * 49,
        "": [-1.0],
    }
    ticks_pdf = pd.concat(
        pd.DataFrame({"code": code, "trade_volume": values})
        for code, values in volumes.items()
    )
    timestamps = START_EPOCH_MS + rng.integers(0, 2 * DAY_MS, len(ticks_pdf))
    return ticks_pdf.assign(
        seq=range(len(ticks_pdf)),
        trade_price=rng.integers(1, 300, len(ticks_pdf)).astype(float),
        raw_timestamp=timestamps,
        trade_date=pd.to_datetime(timestamps, unit="ms").date,
    )


@pytest.fixture(scope="module")
def estimate(spark, ticks, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("estimates")
    invalid_ticks = [
        {"seq": -1, "code": "few", "trade_price": 1.0, "trade_volume": math.inf},
        {"seq": -2},
    ]
    write_table(data_dir, "tick_history", ticks.to_dict("records") + invalid_ticks)
    return lambda plan_name: collect_rows(PLANS[plan_name](spark, str(data_dir)))


def get_tick_group(ticks: pd.DataFrame, row: dict) -> pd.DataFrame:
    code_ticks = ticks[ticks["code"] == row["code"]]
    group = (
        code_ticks[code_ticks["trade_date"] == row["trade_date"]]
        if row.get("trade_date")
        else code_ticks
    )
    assert row["ticks"] == len(group)
    return group


def count_rollup_groups(ticks: pd.DataFrame) -> int:
    return ticks.groupby(["code", "trade_date"]).ngroups + ticks["code"].nunique()


def assert_near_quantile(values: pd.Series, estimate: float, quantile: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_quantile_rank_error_is_within_half_a_percent(estimate, ticks):
    rows = estimate("approx_volume_quantiles")
    assert len(rows) == 3 * count_rollup_groups(ticks)
    for row in rows:
        assert_near_quantile(
            get_tick_group(ticks, row)["trade_volume"], row["volume"], row["quantile"]
        )


def test_median_and_mad_rank_error_is_within_half_a_percent(estimate, ticks):
    rows = estimate("approx_volume_mad")
    assert len(rows) == ticks["code"].nunique()
    for row in rows:
        volumes = get_tick_group(ticks, row)["trade_volume"]
        assert_near_quantile(volumes, row["median_volume"], 0.5)
        assert_near_quantile(
            (volumes - row["median_volume"]).abs(), row["mad_volume"], 0.5
        )


def test_distinct_counts_are_within_five_percent(estimate, ticks):
    rows = estimate("approx_distinct_values")
    assert len(rows) == count_rollup_groups(ticks)
    for row in rows:
        distinct_counts = get_tick_group(ticks, row).nunique()
        assert row["distinct_prices"] == pytest.approx(
            distinct_counts["trade_price"], rel=0.05
        )
        assert row["distinct_volumes"] == pytest.approx(
            distinct_counts["trade_volume"], rel=0.05
        )


def test_dominant_lots_include_only_heavy_hitters(estimate, ticks):
    rows = estimate("approx_dominant_lots")
    assert sorted((row["code"], row["trade_volume"]) for row in rows) == [
        ("lots", 0.0),
        ("lots", 5.0),
    ]
    for row in rows:
        exact_count = (
            get_tick_group(ticks, row)["trade_volume"] == row["trade_volume"]
        ).sum()
        assert row["lot_ticks"] == pytest.approx(exact_count, abs=0.01 * row["ticks"])
