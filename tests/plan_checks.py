"""Helpers for validating a plan against its reference SQL or brute-force implementation."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql
from tickwarden import settings
from tickwarden.plans import statements
from tickwarden.plans.catalog import get_all_plans

PLANS = get_all_plans()
EXACT_PLANS = [
    name for name in PLANS if name in statements.names() or hasattr(brute_force, name)
]

# Low thresholds force small tables onto the large-input code paths: split keys, salted joins, multiple micro-batches.
LARGE_INPUT_SETTINGS = {
    settings.MAX_GROUP_ROWS: 500,
    settings.MAX_BROADCAST_BYTES: 0,
    settings.MICRO_BATCH_ROWS: 1_500,
}


def iter_expected_results(plan_name: str, data_dir: str) -> Iterator[list[dict]]:
    """Yield the results of the plan's brute-force implementation and reference SQL, where available."""
    if hasattr(brute_force, plan_name):
        yield list(getattr(brute_force, plan_name)(data_dir))
    if plan_name in statements.names():
        yield run_sql(data_dir, statements.render_sql(plan_name))


def check_plan(spark: SparkSession, plan_name: str, data_dir: str) -> int:
    """Assert that a plan produces the expected rows and return the row count."""
    assert plan_name in EXACT_PLANS
    rows = [
        _normalize_row(plan_name, row)
        for row in collect_rows(PLANS[plan_name](spark, data_dir))
    ]
    for expected in iter_expected_results(plan_name, data_dir):
        assert_same_rows(rows, expected)
    return len(rows)


def _normalize_row(plan_name: str, row: dict) -> dict:
    """Normalize output that is allowed to vary: JSON formatting and which line is retained when deduplicating a tick."""
    if plan_name == "landed_compaction_job":
        retained_tick = brute_force.extract_trade(
            brute_force.parse(row.pop("message")), "timestamp"
        )
        assert brute_force.TICK_DEDUP_KEY(retained_tick) == brute_force.TICK_DEDUP_KEY(
            row
        )
    json_columns = [
        column
        for column in ("record_value", "line_text")
        if isinstance(row.get(column), str)
    ]
    return row | {
        column: brute_force.canonicalize_json(row[column]) for column in json_columns
    }
