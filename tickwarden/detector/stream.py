"""Streaming evaluation of the alert rules, with each code's buffers in Spark's state store.

The buffers quickly become independent of their initial state. After `buffer_size` non-spike ticks, the baseline
holds only those and any non-alerting spikes between them, and the few possible baselines converge to the same
one. The rest of a chunk of ticks can then be evaluated without the stored state, so the chunks of a hot key are
evaluated in parallel. The code's stateful task receives only each chunk's leading ticks, the alerts already
detected, and the chunk's final buffers. When nearly every tick is a spike, as in a halted market, the buffers
are speculatively estimated from the chunk's leading ticks instead, and the stateful task validates the estimate.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.detector.batch import (
    BUFFER_FIELDS,
    RATE_COLUMNS,
    RATE_FIELDS,
    explode_alerts,
    rates_to_arrow,
)
from tickwarden.detector.rules import (
    Buffers,
    Limits,
    has_alert,
    apply_rules,
    find_spike_indices,
    compute_trailing_means,
)
from tickwarden.operators.arrow_batches import to_numpy_arrays
from tickwarden.operators.keyed_state import DecodeFn, SpeculationError, stateful_scan
from tickwarden.sources.ticks import filter_valid_ticks

# Each unresolved spike doubles the number of candidate baselines to check.
_MAX_UNRESOLVED_SPIKES = 5


def detect_in_stream(
    ticks: DataFrame,
    order_by: Sequence[str],
    limits: Limits = Limits(),
    initial_buffers: DataFrame | None = None,
    *,
    decode: DecodeFn | None = None,
    markets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per alert: the tick's columns, `alert_type` and `rate`. A single task emits each code's alerts.

    Micro-batches must arrive in `order_by` order; the result then matches `detect_alerts`.
    `initial_buffers` is a stream of `code` and the three buffers whose rows all arrive in the first micro-batch.
    If given, `decode` converts the input records to ticks, and `markets` restricts evaluation to its codes.
    """

    def update_state(state: tuple | None, batch: pa.RecordBatch):
        buffers, rates = evaluate_pending_ticks(Buffers(*(state or ())), batch, limits)
        alert_indices = np.flatnonzero(has_alert(rates))
        return tuple(buffers), alert_indices, rates_to_arrow(rates[alert_indices])

    evaluated_ticks = stateful_scan(
        ticks if decode else filter_valid_ticks(ticks),
        ["code"],
        order_by,
        lambda chunk: pre_evaluate_ticks(chunk, limits),
        update_state,
        added_fields=RATE_FIELDS,
        state_fields=BUFFER_FIELDS,
        start=initial_buffers,
        guess=lambda chunk: pre_evaluate_ticks(chunk, limits, guess=True),
        decode=(
            (lambda records: filter_valid_ticks(decode(records))) if decode else None
        ),
        only=markets,
    )
    return explode_alerts(evaluated_ticks)


def pre_evaluate_ticks(
    chunk: pa.RecordBatch,
    limits: Limits,
    reset_indices: Sequence[int] = (),
    guess: bool = False,
) -> tuple[np.ndarray, dict]:
    """Evaluate the state-independent ticks in a chunk of one code's consecutive ticks, dropping those with no alert.

    Returns the indices of the retained ticks and, for each: its rates if `is_judged` is set; `ticks`, which
    counts it and the ticks dropped just before it; and, on the last tick of an evaluated segment, `handover`,
    the three buffers concatenated. `reset_indices` marks where the buffers may later be reset.
    With `guess`, all ticks after the burn-in are evaluated, and the last burn-in tick carries the `assumed` baseline.
    """
    num_ticks, (prices, volumes) = len(chunk), to_numpy_arrays(
        chunk, "trade_price", "trade_volume"
    )
    rates = np.full((num_ticks, len(RATE_COLUMNS)), np.nan)
    (is_evaluated, is_last), (snapshots, assumed_baselines) = np.zeros(
        (2, num_ticks), bool
    ), np.empty((2, num_ticks), object)
    for start, end in pairwise([0, *reset_indices, num_ticks]):
        burn_in, buffers = (_estimate_buffers if guess else _find_converged_buffers)(
            prices[start:end], volumes[start:end], limits
        )
        if start + burn_in < end:
            segment = slice(start + burn_in, end)
            updated_buffers, rates[segment] = apply_rules(
                buffers, prices[segment], volumes[segment], limits
            )
            is_evaluated[segment], is_last[end - 1], snapshots[end - 1] = (
                True,
                True,
                np.concatenate(updated_buffers),
            )
            assumed_baselines[segment.start - 1] = (
                buffers.volume_baseline if guess else None
            )
    output_indices = np.flatnonzero(~is_evaluated | is_last | has_alert(rates))
    return output_indices, rates_to_arrow(rates[output_indices]) | {
        "is_judged": is_evaluated[output_indices],
        "ticks": np.diff(output_indices, prepend=-1),
        "handover": pa.array(snapshots[output_indices], pa.list_(pa.float64())),
        "assumed": pa.array(assumed_baselines[output_indices], pa.list_(pa.float64())),
    }


def _find_converged_buffers(
    prices: np.ndarray, volumes: np.ndarray, limits: Limits
) -> tuple[int, Buffers]:
    """Return the tick count after which the buffers are independent of prior state, and the buffers at that point.

    If convergence cannot be established, return the total tick count and empty buffers.
    """
    size = limits.buffer_size
    not_converged = (len(volumes), Buffers())
    # The leading volumes lack a full lookback window here, so any of them might be a spike.
    is_non_spike = np.arange(len(volumes)) >= size
    is_non_spike[
        find_spike_indices(volumes, compute_trailing_means((), volumes, size), limits)
    ] = False
    non_spikes = np.flatnonzero(is_non_spike)
    if len(non_spikes) <= size:
        return not_converged
    first = np.argmin(non_spikes[size - 1 :] - non_spikes[: len(non_spikes) - size + 1])
    non_spikes, end = non_spikes[first : first + size], non_spikes[first + size - 1] + 1
    spikes = np.setdiff1d(np.arange(non_spikes[0], end), non_spikes)
    window = slice(end - size, end)
    if not len(spikes):
        return end, Buffers(prices[window], volumes[window], volumes[window])
    burn_in_slice = slice(end, end + limits.run_up)
    if len(spikes) > _MAX_UNRESOLVED_SPIKES or burn_in_slice.stop >= len(volumes):
        return not_converged
    non_alerting_subsets = (
        subset
        for count in range(len(spikes) + 1)
        for subset in combinations(spikes, count)
    )
    baselines = (
        volumes[sorted([*non_spikes, *subset])[-size:]]
        for subset in non_alerting_subsets
    )
    initial_states = (
        Buffers(prices[window], volumes[window], baseline) for baseline in baselines
    )
    final_states = [
        apply_rules(state, prices[burn_in_slice], volumes[burn_in_slice], limits)[0]
        for state in initial_states
    ]
    return (
        (burn_in_slice.stop, final_states[0])
        if all(np.array_equal(other, final_states[0]) for other in final_states)
        else not_converged
    )


def _estimate_buffers(
    prices: np.ndarray, volumes: np.ndarray, limits: Limits
) -> tuple[int, Buffers]:
    return (
        limits.run_up,
        apply_rules(
            Buffers(), prices[: limits.run_up], volumes[: limits.run_up], limits
        )[0],
    )


def evaluate_pending_ticks(
    buffers: Buffers,
    batch: pa.RecordBatch,
    limits: Limits,
    reset_indices: Sequence[int] = (),
) -> tuple[Buffers, np.ndarray]:
    """Evaluate the ticks that `pre_evaluate_ticks` deferred, resetting the buffers at `reset_indices`.

    Returns the final buffers, as lists, and the rates for all rows. Raises `SpeculationError` if an
    assumed baseline does not match the actual one.
    """
    prices, volumes, is_evaluated = to_numpy_arrays(
        batch, "trade_price", "trade_volume", "is_judged"
    )
    rates = np.column_stack(to_numpy_arrays(batch, *RATE_COLUMNS))
    snapshots = batch["handover"]
    buffers_by_index = {0: buffers}
    for index, snapshot in zip(
        np.flatnonzero(snapshots.is_valid()), snapshots.drop_null()
    ):
        buffers_by_index[index + 1] = Buffers(
            *snapshot.values.to_numpy().reshape(len(Buffers._fields), -1)
        )
    buffers_by_index |= dict.fromkeys(reset_indices, Buffers())
    for start, end in pairwise([*sorted(buffers_by_index), len(batch)]):
        buffers, pending_indices = buffers_by_index[start], start + np.flatnonzero(
            ~is_evaluated[start:end]
        )
        if len(pending_indices):
            buffers, rates[pending_indices] = apply_rules(
                buffers, prices[pending_indices], volumes[pending_indices], limits
            )
            assumed_baseline = batch["assumed"][pending_indices[-1]]
            if assumed_baseline.is_valid and not np.array_equal(
                assumed_baseline.values, buffers.volume_baseline
            ):
                raise SpeculationError
    return Buffers(*(np.asarray(values).tolist() for values in buffers)), rates
