"""Shared test helpers."""

import io
import math
import threading
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tickwarden.sources.tables import SCHEMAS, table_path

_EXPLAIN_LOCK = threading.Lock()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. `explain` only prints to stdout, so a lock keeps the capture thread-safe."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows match regardless of order, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [
        row[name].astimezone(UTC) if isinstance(row[name], datetime) else row[name]
        for name in sorted(row)
    ]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
