"""Price and volume alert rules: hand-computed cases and property-based tests against the brute-force reference."""

import math
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import collect_rows
from tickwarden.detector.batch import detect_alerts
from tickwarden.detector.rules import Buffers, Limits, apply_rules
from tickwarden.detector.stream import (
    detect_in_stream,
    evaluate_pending_ticks,
    pre_evaluate_ticks,
)
from tickwarden.sources.replay import replay
from tickwarden.streaming.job import Stage, StreamJob, to_parquet


def ticks_with_prices(*prices: float) -> list[tuple[float, float]]:
    return [(price, 1) for price in prices]


def ticks_with_volumes(*volumes: float) -> list[tuple[float, float]]:
    return [(100, volume) for volume in volumes]


CONSTANT_PRICE_TICKS = ticks_with_prices(100) * 50
# These volumes have mean 2, median 2 and MAD 1.
MIXED_VOLUME_TICKS = ticks_with_volumes(1, 3) * 25

# Case name -> (input ticks as (price, volume), expected alerts as (position, type, rate)).
CASES = {
    "the 50th tick is not judged": (
        CONSTANT_PRICE_TICKS[1:] + ticks_with_prices(200),
        [],
    ),
    "the 51st tick is judged": (
        CONSTANT_PRICE_TICKS + ticks_with_prices(200),
        [(50, "price", 100)],
    ),
    "the price limit is inclusive": (
        CONSTANT_PRICE_TICKS + ticks_with_prices(101.5),
        [(50, "price", 1.5)],
    ),
    "just below the price limit": (
        CONSTANT_PRICE_TICKS + ticks_with_prices(101.49),
        [],
    ),
    "a fall alerts too": (
        CONSTANT_PRICE_TICKS + ticks_with_prices(98),
        [(50, "price", -2)],
    ),
    "alerting prices enter the mean": (
        CONSTANT_PRICE_TICKS + ticks_with_prices(102) * 30,
        [(50 + k, "price", (102 / (100 + 0.04 * k) - 1) * 100) for k in range(13)],
    ),
    "a mean price of zero": (ticks_with_prices(0) * 50 + ticks_with_prices(1), []),
    "a flat baseline hides any spike": (
        CONSTANT_PRICE_TICKS + ticks_with_volumes(1_000_000),
        [],
    ),
    "the ratio limit is inclusive": (
        MIXED_VOLUME_TICKS + ticks_with_volumes(20),
        [(50, "volume", 12.141)],
    ),
    "just below the ratio limit": (MIXED_VOLUME_TICKS + ticks_with_volumes(19.99), []),
    "the ratio limit is met exactly by fractions": (
        ticks_with_volumes(0.005, 0.015) * 25 + ticks_with_volumes(0.1),
        [(50, "volume", 12.141)],
    ),
    "alerting volumes enter the mean": (
        MIXED_VOLUME_TICKS + ticks_with_volumes(20, 23),
        [(50, "volume", 12.141)],
    ),
    "alerting volumes stay out of the baseline": (
        MIXED_VOLUME_TICKS + ticks_with_volumes(20, 23.9),
        [(50, "volume", 12.141), (51, "volume", 14.77155)],
    ),
    "one tick raises both": (
        MIXED_VOLUME_TICKS + [(102, 20)],
        [(50, "price", 2), (50, "volume", 12.141)],
    ),
}


@pytest.fixture(scope="module", params=["batch", "stream"])
def alerts_by_case(request, spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run all cases together as interleaved codes, which also verifies that state is isolated per code."""
    rows = [
        (
            position * len(CASES) + case_index,
            case,
            float(price),
            float(volume),
            position,
        )
        for case_index, (case, (ticks, _)) in enumerate(CASES.items())
        for position, (price, volume) in enumerate(ticks)
    ]
    ticks = spark.createDataFrame(
        rows,
        "seq bigint, code string, trade_price double, trade_volume double, place int",
    )
    if request.param == "batch":
        return brute_force.group_rows(collect_rows(detect_alerts(ticks)))
    base_dir = tmp_path_factory.mktemp("cases")
    alerts = detect_in_stream(replay(ticks, ["seq"], f"{base_dir}/input"), ["seq"])
    StreamJob(
        spark, [Stage("cases", to_parquet(alerts, f"{base_dir}/alerts"))]
    ).catch_up(f"{base_dir}/progress")
    return brute_force.group_rows(
        collect_rows(spark.read.parquet(f"{base_dir}/alerts"))
    )


@pytest.mark.parametrize("case", CASES)
def test_alerts_match_hand_computed_case(alerts_by_case, case):
    actual = sorted(
        (alert["place"], alert["alert_type"], alert["rate"])
        for alert in alerts_by_case[case]
    )
    assert actual == [
        (position, alert_type, pytest.approx(rate))
        for position, alert_type, rate in CASES[case][1]
    ]


@pytest.mark.parametrize(
    "setting", [{"buffer_size": 0}, {"z_limit": -1}, {"pct_limit": math.nan}]
)
def test_limits_must_be_positive_and_finite(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Limits(**setting)


TICKS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([0, 99, 100, 100.5, 103]),
        st.sampled_from([-2, 0, 0.25, 1, 1, 2, 3, 3, 40, 900]),
    ),
    min_size=20,
    max_size=120,
)
SPLIT_POINTS_STRATEGY = st.sets(st.integers(1, 119), max_size=5)
LIMITS_STRATEGY = st.builds(
    Limits,
    st.integers(1, 6),
    st.sampled_from([0.5, 5.0]),
    st.sampled_from([0.5, 2.0, 10.0]),
)


def split_into_batches(ticks: list, split_points: set[int]) -> list[pd.DataFrame]:
    ticks_pdf = pd.DataFrame(
        ticks, columns=["trade_price", "trade_volume"], dtype=float
    ).assign(place=range(len(ticks)))
    boundaries = [
        0,
        *sorted(point for point in split_points if point < len(ticks)),
        len(ticks),
    ]
    return [ticks_pdf[start:end] for start, end in pairwise(boundaries)]


def assert_rates_match_reference(
    actual: pd.DataFrame, ticks: list, limits: Limits
) -> None:
    reference = brute_force.evaluate_ticks(
        split_into_batches(ticks, set())[0].to_dict("records"), **vars(limits)
    )
    for alert_type in ("volume", "price"):
        expected = {
            tick["place"]: tick["rates"][alert_type]
            for tick in reference
            if alert_type in tick["rates"]
        }
        assert actual.set_index("place")[
            f"{alert_type}_rate"
        ].dropna().to_dict() == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(TICKS_STRATEGY, SPLIT_POINTS_STRATEGY, LIMITS_STRATEGY)
def test_buffers_preserve_rule_state_across_any_batch_split(
    ticks, split_points, limits
):
    buffers, evaluated_batches = Buffers(), []
    for batch in split_into_batches(ticks, split_points):
        prices = batch["trade_price"].to_numpy()
        volumes = batch["trade_volume"].to_numpy()
        buffers, rates = apply_rules(buffers, prices, volumes, limits)
        evaluated_batches.append(
            batch.assign(volume_rate=rates[:, 0], price_rate=rates[:, 1])
        )
        assert max(map(len, buffers)) <= limits.buffer_size
    assert_rates_match_reference(pd.concat(evaluated_batches), ticks, limits)


@settings(deadline=None, database=None)
@given(TICKS_STRATEGY, SPLIT_POINTS_STRATEGY, LIMITS_STRATEGY)
def test_stateless_pre_evaluation_produces_same_alerts(ticks, split_points, limits):
    condensed_batches = []
    for batch in split_into_batches(ticks, split_points):
        retained_indices, pre_evaluated = pre_evaluate_ticks(
            pa.RecordBatch.from_pandas(batch), limits
        )
        condensed_batches.append(
            pa.record_batch(dict(batch.take(retained_indices).items()) | pre_evaluated)
        )
    rows = pa.concat_batches(condensed_batches)
    _, rates = evaluate_pending_ticks(Buffers(), rows, limits)
    evaluated = rows.to_pandas().assign(volume_rate=rates[:, 0], price_rate=rates[:, 1])
    assert evaluated["ticks"].sum() == len(ticks)
    assert_rates_match_reference(evaluated, ticks, limits)
