"""Check the physical plan properties that queries need in order to scale."""

import re

import pytest

from tests.plan_checks import PLANS
from tests.support import get_physical_plan
from tickwarden.plans import reports

REPORT_PLANS = [
    name for name, plan in PLANS.items() if plan.__module__ == reports.__name__
]


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize("name", REPORT_PLANS)
def test_report_avoids_cross_joins_row_udfs_and_unpartitioned_windows(
    side_by_side, small_dir, name
):
    plan = side_by_side(
        lambda spark, name: get_physical_plan(PLANS[name](spark, small_dir))
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        extract_operators(plan)
    )
    assert not re.search(
        r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan
    ), "a window lacks a partitioning"


@pytest.mark.parametrize(
    "name",
    [
        "detector_alerts",
        "price_deviation",
        "volume_zscore_trailing",
        "price_alert_runs",
    ],
)
def test_rules_shuffle_once_and_push_down_filters(spark, small_dir, name):
    plan = get_physical_plan(PLANS[name](spark, small_dir))
    assert extract_operators(plan).count("Exchange") == 1
    assert re.search(
        r"PushedFilters: .*IsNotNull\(code\).*LessThan\(trade_price,Infinity\)", plan
    )


def test_price_rule_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(PLANS["price_deviation"](spark, small_dir))
    assert (
        "ReadSchema: struct<seq:bigint,code:string,trade_price:double,trade_volume:double>"
        in plan
    )


@pytest.mark.parametrize("name", ["tick_decode", "alert_decode"])
def test_decoding_parses_json_once_in_jvm_without_shuffle(spark, small_dir, name):
    plan = get_physical_plan(PLANS[name](spark, small_dir))
    assert plan.count("from_json(") == 1
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }
