"""Check every plan with an exact result against its reference SQL or brute-force implementation."""

import pytest

from tests.awkward_tables import write_table, write_with_extremes
from tests.plan_checks import LARGE_INPUT_SETTINGS, EXACT_PLANS, PLANS, check_plan
from tests.support import collect_rows
from tickwarden.settings import configured
from tickwarden.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory, awkward_dir) -> str:
    data_dir = tmp_path_factory.mktemp("extreme")
    write_with_extremes(awkward_dir, data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_on_sample_tables(side_by_side, sample_dir, name):
    assert side_by_side(lambda spark, name: check_plan(spark, name, sample_dir)) > 0


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_on_edge_cases_with_large_input_settings(
    side_by_side, awkward_dir, name
):
    def check(spark, name):
        with configured(spark, LARGE_INPUT_SETTINGS):
            return check_plan(spark, name, awkward_dir)

    assert side_by_side(check) > 0


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(side_by_side, empty_dir, name):
    rows = side_by_side(lambda spark, name: collect_rows(PLANS[name](spark, empty_dir)))
    assert len(rows) == {"price_threshold_sweep": 12, "live_run_report": 4}.get(name, 0)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_extreme_values(side_by_side, extreme_dir, name):
    assert (
        side_by_side(
            lambda spark, name: PLANS[name](spark, extreme_dir).toArrow().num_rows
        )
        > 0
    )


def test_only_estimates_and_models_lack_an_exact_check():
    assert sorted(set(PLANS) - set(EXACT_PLANS)) == [
        "alert_triage_model",
        "approx_distinct_values",
        "approx_dominant_lots",
        "approx_volume_mad",
        "approx_volume_quantiles",
        "live_backlog_monitor",
        "market_clusters",
        "volatility_regimes",
    ]
