"""Throttle notifications with a cooldown, so that a single market move does not flood the chat."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.arrow_batches import to_numpy_arrays
from tickwarden.operators.keyed_state import max_preceding_times, stateful_scan
from tickwarden.streaming.job import Stage, StreamJob, to_parquet

COOLDOWN_MS = 5 * MINUTE_MS

_SENT_SCHEMA = "alert_id bigint, code string, alert_type string, raw_timestamp bigint, held_before bigint"
_STATE_SCHEMA = "last_alert_id bigint, last_sent_ms bigint, held bigint"


def cooldown_job(
    alerts: DataFrame, output: str, cooldown_ms: int = COOLDOWN_MS
) -> StreamJob:
    """Throttle a stream of archived alerts in `alert_id` order to at most one per code, type and cooldown period.

    The cooldown is measured in exchange time from the last emitted alert; suppressed alerts do not extend it.
    """
    if cooldown_ms <= 0:
        raise ValueError(f"pause_ms must be positive, not {cooldown_ms}")

    def update_state(state: tuple | None, candidates: pa.RecordBatch):
        ids, times, counts, end_ids = to_numpy_arrays(
            candidates, "alert_id", "raw_timestamp", "alerts", "through_id"
        )
        last_id, last_sent_ms, prior_suppressed = state or (None, None, 0)
        # Binary-search the running maximum timestamp for the first alert at or after the end of the cooldown.
        running_max = np.maximum.accumulate(times)
        emit_indices = []
        while last_sent_ms is None or last_sent_ms + cooldown_ms <= int(
            running_max[-1]
        ):
            emit_indices.append(
                0
                if last_sent_ms is None
                else int(np.searchsorted(running_max, last_sent_ms + cooldown_ms))
            )
            last_sent_ms = int(running_max[emit_indices[-1]])
        # Duplicates of an alert may span two micro-batches, in which case it has already been counted.
        already_counted = int(ids[0] == last_id)
        offsets = np.append(0, np.cumsum(counts))
        suppressed = (
            np.diff(
                [
                    already_counted - 1 - prior_suppressed,
                    *offsets[emit_indices],
                    offsets[-1],
                ]
            )
            - 1
        )
        return (
            (int(end_ids[-1]), last_sent_ms, int(suppressed[-1])),
            emit_indices,
            {"held_before": suppressed[:-1]},
        )

    sent_df = stateful_scan(
        alerts.select("alert_id", "code", "alert_type", "raw_timestamp").dropna(),
        ["code", "alert_type"],
        ["alert_id"],
        _select_candidate_alerts,
        update_state,
        added_fields="held_before bigint",
        state_fields=_STATE_SCHEMA,
    )
    return StreamJob(
        alerts.sparkSession, [Stage("cooldown", to_parquet(sent_df, f"{output}/sent"))]
    )


def _select_candidate_alerts(slab: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Select alerts newer than all preceding ones, since only these can be emitted.

    Each candidate carries the count and last ID of the distinct alerts from itself up to the next candidate.
    """
    ids, first_indices = np.unique(slab["alert_id"].to_numpy(), return_index=True)
    times = slab["raw_timestamp"].to_numpy()[first_indices]
    candidate_indices = np.append(
        0, np.flatnonzero(times > max_preceding_times(times, None))
    )
    ends = np.append(candidate_indices[1:], len(ids))
    return first_indices[candidate_indices], {
        "alerts": ends - candidate_indices,
        "through_id": ids[ends - 1],
    }


def read_sent(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts emitted so far, each with the number suppressed since the previous one."""
    return spark.read.schema(_SENT_SCHEMA).parquet(f"{output}/sent")
