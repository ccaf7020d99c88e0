"""A detector that resets a code's buffers after an idle timeout, so that an outage causes no false alerts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickwarden.detector.batch import (
    BUFFER_FIELDS,
    RATE_FIELDS,
    explode_alerts,
    rates_to_arrow,
)
from tickwarden.detector.rules import Buffers, Limits, has_alert
from tickwarden.detector.stream import evaluate_pending_ticks, pre_evaluate_ticks
from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.arrow_batches import to_numpy_arrays
from tickwarden.operators.keyed_state import (
    exceeds_gap,
    max_preceding_times,
    stateful_scan,
)
from tickwarden.sources.ticks import filter_timestamped_ticks
from tickwarden.streaming.job import Stage, StreamJob, to_parquet

IDLE_TIMEOUT_MS = 30 * MINUTE_MS

_TICK_COLUMNS = ("seq", "code", "trade_price", "trade_volume", "raw_timestamp")
# The log holds the alerting ticks and the last tick of each session in each micro-batch. `first_seq`
# identifies the session, and `stretch_ticks` is its running tick count.
_ADDED_SCHEMA = f"{RATE_FIELDS}, first_seq bigint, stretch_ticks bigint"
_LOG_SCHEMA = f"seq bigint, code string, trade_price double, trade_volume double, raw_timestamp bigint, {_ADDED_SCHEMA}"
_STATE_SCHEMA = (
    f"newest_ms bigint, first_seq bigint, stretch_ticks bigint, {BUFFER_FIELDS}"
)


def idle_reset_job(
    archive: DataFrame,
    output: str,
    limits: Limits = Limits(),
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> StreamJob:
    """Evaluate a stream of archive rows in `seq` order, writing alerts as they occur.

    A tick more than `idle_ms` after its code's latest preceding timestamp starts a new session with empty buffers.
    """

    def reduce_chunk(
        chunk: pa.RecordBatch, speculative: bool = False
    ) -> tuple[np.ndarray, dict]:
        # Every real gap is also a gap within its chunk, so splitting at those preserves every possible session start.
        times = chunk["raw_timestamp"].to_numpy()
        gaps = np.flatnonzero(
            exceeds_gap(times, max_preceding_times(times, None), idle_ms)
        )
        retained_indices, pre_evaluated = pre_evaluate_ticks(
            chunk, limits, gaps, speculative
        )
        return retained_indices, pre_evaluated | {
            "newest_ms": np.maximum.accumulate(times)[retained_indices]
        }

    def update_state(state: tuple | None, rows: pa.RecordBatch):
        seqs, times, max_times, is_evaluated, tick_counts = to_numpy_arrays(
            rows, "seq", "raw_timestamp", "newest_ms", "is_judged", "ticks"
        )
        latest_ms, first_seq, previous_count, *buffers = state or (None, seqs[0], 0)
        preceding_max = max_preceding_times(max_times, latest_ms)
        is_reset = exceeds_gap(times, preceding_max, idle_ms) & ~is_evaluated
        buffers, rates = evaluate_pending_ticks(
            Buffers(*buffers), rows, limits, np.flatnonzero(is_reset)
        )

        session_indices = np.cumsum(is_reset)
        running_counts = np.cumsum(tick_counts)
        first_seqs = np.append(first_seq, seqs[is_reset])[session_indices]
        session_ticks = (
            running_counts
            - np.append(-previous_count, running_counts[is_reset] - 1)[session_indices]
        )
        log_indices = np.flatnonzero(has_alert(rates) | np.append(is_reset[1:], True))
        added_columns = rates_to_arrow(rates[log_indices]) | {
            "first_seq": first_seqs[log_indices],
            "stretch_ticks": session_ticks[log_indices],
        }
        return (
            (
                int(max(preceding_max[-1], max_times[-1])),
                int(first_seqs[-1]),
                int(session_ticks[-1]),
                *buffers,
            ),
            log_indices,
            added_columns,
        )

    ticks = filter_timestamped_ticks(archive).select(*_TICK_COLUMNS)
    log = stateful_scan(
        ticks,
        ["code"],
        ["seq"],
        reduce_chunk,
        update_state,
        added_fields=_ADDED_SCHEMA,
        state_fields=_STATE_SCHEMA,
        guess=lambda chunk: reduce_chunk(chunk, speculative=True),
    )
    return StreamJob(
        archive.sparkSession, [Stage("idle-reset", to_parquet(log, f"{output}/log"))]
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts raised so far, each with the `first_seq` of its session."""
    return explode_alerts(_read_log(spark, output)).drop("stretch_ticks")


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per session, including open ones, with its `seq` range and its tick and alert counts."""
    return (
        _read_log(spark, output)
        .groupBy("code", "first_seq")
        .agg(
            F.max("seq").alias("last_seq"),
            F.max("stretch_ticks").alias("ticks"),
            count("price_rate").alias("price_alerts"),
            count("volume_rate").alias("volume_alerts"),
        )
    )


def _read_log(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{output}/log")
