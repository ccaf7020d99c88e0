"""Batch evaluation of the alert rules over a DataFrame of ticks."""

from collections.abc import Sequence
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, least, size

from tickwarden.detector.rules import Buffers, Limits, has_alert, apply_rules
from tickwarden.operators.arrow_batches import to_numpy_arrays
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.scan import STATE, Scan, State, ordered_scan
from tickwarden.sources.ticks import filter_valid_ticks

RATE_COLUMNS = ("volume_rate", "price_rate")
RATE_FIELDS = ", ".join(f"{name} double" for name in RATE_COLUMNS)
BUFFER_FIELDS = ", ".join(f"{name} array<double>" for name in Buffers._fields)
LIMIT_COLUMNS = tuple(field.name for field in fields(Limits))


def evaluate_ticks(
    ticks: DataFrame,
    order_by: Sequence[str] = ("seq",),
    limits: Limits | None = Limits(),
    *,
    grouping: Grouping | None = None,
    buffers: DataFrame | None = None,
    keep_warm_up: bool = False,
) -> Scan:
    """Apply both rules to the rows that have a `code` and a finite `trade_price` and `trade_volume`.

    The scan outputs the alerting ticks with `volume_rate` and `price_rate` (null where that rule did
    not trigger). With `keep_warm_up`, it also outputs warm-up ticks, flagged by `is_warm_up`.
    If `limits` is None, each code's limits are read from its ticks' `LIMIT_COLUMNS`. `buffers` holds
    the initial state per code, and `grouping` overrides the default of one series per code.
    """
    grouping = grouping or Grouping.measure(ticks, "code")

    def process_batch(state: State | None, batch: pa.RecordBatch):
        effective_limits = limits or Limits(
            *(batch[name][0].as_py() for name in LIMIT_COLUMNS)
        )
        previous_buffers = Buffers(*(state or ()))
        updated_buffers, rates = apply_rules(
            previous_buffers,
            *to_numpy_arrays(batch, "trade_price", "trade_volume"),
            effective_limits,
        )
        is_warm_up = (
            np.arange(len(batch)) + len(previous_buffers.prices)
            < effective_limits.buffer_size
        )
        output_indices = np.flatnonzero(has_alert(rates) | (is_warm_up & keep_warm_up))
        return (
            updated_buffers,
            output_indices,
            rates_to_arrow(rates[output_indices])
            | {"is_warm_up": is_warm_up[output_indices]},
        )

    added_fields = f"{RATE_FIELDS}, is_warm_up boolean" if keep_warm_up else RATE_FIELDS
    initial_state = (
        None if buffers is None else buffers.withColumn(STATE, array(*Buffers._fields))
    )
    burn_in = (limits or Limits()).run_up
    return ordered_scan(
        filter_valid_ticks(ticks),
        grouping,
        order_by,
        process_batch,
        added_fields,
        run_up=burn_in,
        start=initial_state,
    )


def rates_to_arrow(rates: np.ndarray) -> dict[str, pa.Array]:
    """Convert the rates from `apply_rules` to Arrow arrays matching `RATE_FIELDS`, with null for no alert."""
    return {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(RATE_COLUMNS, rates.T)
    }


def buffer_columns() -> list[Column]:
    """Extract the three buffers as named columns from the final states of `evaluate_ticks`."""
    return [col(STATE)[index].alias(name) for index, name in enumerate(Buffers._fields)]


def explode_alerts(evaluated_ticks: DataFrame) -> DataFrame:
    """Unpivot `volume_rate` and `price_rate` into `alert_type` and `rate` rows, with each tick's volume alert first."""
    alerts = evaluated_ticks.selectExpr(
        "*",
        "stack(2, 'volume', volume_rate, 'price', price_rate) AS (alert_type, rate)",
    )
    return alerts.where(isnotnull("rate")).drop(*RATE_COLUMNS)


def detect_alerts(
    ticks: DataFrame,
    order_by: Sequence[str] = ("seq",),
    limits: Limits | None = Limits(),
) -> DataFrame:
    """Return one row per alert: the tick's columns, `alert_type` and `rate`. See `evaluate_ticks` for the input."""
    return explode_alerts(evaluate_ticks(ticks, order_by, limits).rows)


def compute_final_buffers(ticks: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return each code's final state in `seq` order: `last_seq`, the three buffers, and `ready` if all are full."""
    states = evaluate_ticks(
        ticks.select("seq", "code", "trade_price", "trade_volume"), limits=limits
    ).final_states
    buffers = states.select("code", col("seq").alias("last_seq"), *buffer_columns())
    return buffers.withColumn(
        "ready", least(*map(size, Buffers._fields)) == limits.buffer_size
    )
