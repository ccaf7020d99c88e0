"""Detect silences: gaps in a code's data during which the rules had no input to evaluate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_subtract

from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.arrow_batches import to_numpy_arrays
from tickwarden.operators.keyed_state import (
    exceeds_gap,
    max_preceding_times,
    stateful_scan,
)
from tickwarden.storage.files import Location
from tickwarden.streaming.job import Stage, StreamJob, to_parquet

SILENCE_THRESHOLD_MS = 10 * MINUTE_MS

_STAGE = "silence"
_SILENCE_SCHEMA = "code string, from_ms bigint, until_ms bigint, resumed_seq bigint"


def silence_job(
    archive: DataFrame, output_path: str, threshold_ms: int = SILENCE_THRESHOLD_MS
) -> StreamJob:
    """Build a job that scans a stream of archive rows in `seq` order and writes each silence once data resumes."""

    def find_session_starts(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Split the batch into sessions at each gap and return their start indices and maximum timestamps.

        Only the batch's first row and rows that follow a gap can end a silence.
        """
        times = batch["raw_timestamp"].to_numpy()
        start_indices = np.append(
            0,
            np.flatnonzero(
                exceeds_gap(times, max_preceding_times(times, None), threshold_ms)
            ),
        )
        return start_indices, {"newest_ms": np.maximum.reduceat(times, start_indices)}

    def update_state(state: tuple | None, session_starts: pa.RecordBatch):
        start_times, max_times = to_numpy_arrays(
            session_starts, "raw_timestamp", "newest_ms"
        )
        preceding_max = max_preceding_times(max_times, state[0] if state else None)
        resume_indices = np.flatnonzero(
            exceeds_gap(start_times, preceding_max, threshold_ms)
        )
        return (
            (int(max(preceding_max[-1], max_times[-1])),),
            resume_indices,
            {"from_ms": preceding_max[resume_indices]},
        )

    events = archive.select("seq", "code", "raw_timestamp").dropna()
    resume_events = stateful_scan(
        events,
        ["code"],
        ["seq"],
        find_session_starts,
        update_state,
        added_fields="from_ms bigint",
        state_fields="newest_ms bigint",
    )
    silences = resume_events.selectExpr(
        "code", "from_ms", "raw_timestamp AS until_ms", "seq AS resumed_seq"
    )
    return StreamJob(
        archive.sparkSession,
        [Stage(_STAGE, to_parquet(silences, f"{output_path}/silences"))],
    )


def read_silences(
    spark: SparkSession,
    output_path: str,
    checkpoint_path: str,
    threshold_ms: int = SILENCE_THRESHOLD_MS,
) -> DataFrame:
    """Return completed silences plus ongoing ones from the job's state store, which have a null `until_ms`."""
    completed_silences = spark.read.schema(_SILENCE_SCHEMA).parquet(
        f"{output_path}/silences"
    )
    if not Location(spark, f"{checkpoint_path}/{_STAGE}/commits").last_name("[0-9]*"):
        return completed_silences
    state = spark.read.format("statestore").load(f"{checkpoint_path}/{_STAGE}")
    last_seen = state.select(
        "key.code", col("value.groupState.newest_ms").alias("from_ms")
    )
    max_event_time = last_seen.agg(F.max("from_ms")).scalar()
    ongoing_silences = last_seen.filter(
        col("from_ms") < try_subtract(max_event_time, lit(threshold_ms))
    )
    return completed_silences.unionByName(ongoing_silences, allowMissingColumns=True)
