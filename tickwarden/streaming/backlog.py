"""Monitor the detector's throughput and backlog (consumer lag) per partition, including while it is stalled."""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickwarden.detector.rules import Limits
from tickwarden.sources.topics import RECORD_ORDER, Topics
from tickwarden.storage.tables import AppendTable, cached
from tickwarden.streaming.detection import detector_job
from tickwarden.streaming.job import ProgressPoller, StreamJob

logger = logging.getLogger(__name__)

_POSITION = "position"
_COUNT_SCHEMA = "place int, partition_no int, consumed bigint, backlog bigint"
_METRICS_SCHEMA = (
    "batch_id bigint, partition_no int, started_at timestamp, consumed bigint, backlog bigint, "
    "records_per_second double, catch_up_seconds double, is_behind boolean"
)


class BatchProgress(NamedTuple):
    """Progress of one micro-batch. An empty position means the start of the topic; `before` is None if unknown."""

    batch_id: int
    started_at: str
    duration_ms: int
    before: dict | None
    after: dict


class BacklogGauge(Protocol):
    """Interface for measuring the detector's position in its topic and the remaining backlog."""

    def positions(self, report: dict) -> tuple[dict | None, dict]:
        """Return a micro-batch's start and end positions from its progress report. The start is None if unknown."""

    def counts(
        self, spark: SparkSession, batches: Sequence[BatchProgress]
    ) -> DataFrame:
        """Return the `consumed` and `backlog` counts per `place` (index into `batches`) and `partition_no`."""


@dataclass(frozen=True)
class FileBacklogGauge:
    """Measures a file-backed topic's backlog by counting the current `records` after the detector's position."""

    records: Callable[[], DataFrame]

    def positions(self, report: dict) -> tuple[dict | None, dict]:
        return {} if report["batchId"] == 0 else None, report["observedMetrics"][
            _POSITION
        ]

    def counts(
        self, spark: SparkSession, batches: Sequence[BatchProgress]
    ) -> DataFrame:
        def build_counts(index: int, batch: BatchProgress) -> Column:
            backlog = count_if(_is_after_position(batch.after))
            before = (
                lit(None)
                if batch.before is None
                else count_if(_is_after_position(batch.before))
            )
            return struct(
                lit(index).alias("place"),
                (before - backlog).alias("consumed"),
                backlog.alias("backlog"),
            )

        unread = self.records().filter(
            _is_after_position(
                batches[0].after if batches[0].before is None else batches[0].before
            )
        )
        per_batch = array(
            *(build_counts(index, batch) for index, batch in enumerate(batches))
        )
        return (
            unread.groupBy("partition_no")
            .agg(per_batch.alias("counts"))
            .select("partition_no", inline("counts"))
        )


@dataclass(frozen=True)
class KafkaBacklogGauge:
    """Measures a Kafka topic's backlog by comparing the detector's offsets with `newest_offsets` per partition.

    A query's first progress report has no start offsets, so `consumed` is null for that micro-batch.
    """

    newest_offsets: Callable[[], Mapping[int, int]]

    def positions(self, report: dict) -> tuple[dict | None, dict]:
        source = report["sources"][0]
        [(topic, end_offsets)] = source["endOffset"].items()
        return (source["startOffset"] or {}).get(topic), end_offsets

    def counts(
        self, spark: SparkSession, batches: Sequence[BatchProgress]
    ) -> DataFrame:
        rows = []
        for partition, latest_offset in self.newest_offsets().items():
            for index, batch in enumerate(batches):
                start = (batch.before or {}).get(str(partition))
                end = batch.after.get(str(partition))
                consumed = (
                    0
                    if batch.before == batch.after
                    else None if None in (start, end) else end - start
                )
                rows.append(
                    (
                        index,
                        partition,
                        consumed,
                        None if end is None else latest_offset - end,
                    )
                )
        return spark.createDataFrame(rows, _COUNT_SCHEMA)


class BacklogMonitor:
    """Writes metrics per micro-batch and partition to `<output>/backlog`, and warns if the detector is lagging.

    A partition is lagging if clearing its backlog would take more than `tolerance_seconds` at its current
    throughput. If no micro-batch completes in an interval, zero consumption is recorded under the pending
    batch's ID; a partition is then lagging once its backlog has waited longer than the tolerance.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gauge: BacklogGauge,
        tolerance_seconds: float = 60.0,
        interval_seconds: float = 20.0,
    ):
        self.spark = spark
        self.gauge = gauge
        self.tolerance_seconds = tolerance_seconds
        self.interval_seconds = interval_seconds
        self._table = AppendTable(spark, f"{output}/backlog")
        self._new_reports = ProgressPoller()
        self._reports = []
        self._checked_at = self._waiting_since = time.monotonic()

    def check(self, query: StreamingQuery) -> None:
        """Buffer new progress reports before Spark evicts them. Flush when the interval elapses or the query stops."""
        self._reports += [
            json.loads(report.json) for report in self._new_reports(query)
        ]
        if (
            not query.isActive
            or time.monotonic() - self._checked_at >= self.interval_seconds
        ):
            if not self.record(self._reports) and query.isActive:
                self.record_wait()
            self._reports, self._checked_at = [], time.monotonic()

    def record(self, reports: Sequence[dict]) -> bool:
        """Write metrics for the progress reports not yet recorded. Return False if there are none."""
        (batch_id, position), batches = self._reached(), []
        for report in reports:
            if report["batchId"] > batch_id:
                start, end = self.gauge.positions(report)
                start = (
                    position
                    if start is None and position and report["batchId"] == batch_id + 1
                    else start
                )
                batches.append(
                    BatchProgress(
                        report["batchId"],
                        report["timestamp"],
                        report["batchDuration"],
                        start,
                        end,
                    )
                )
                batch_id, position = report["batchId"], end
        if batches:
            self._waiting_since = time.monotonic()
            self._store(batches, batch_id)
        return bool(batches)

    def record_wait(self) -> None:
        """Record the backlog that has accumulated after the last completed micro-batch."""
        (batch_id, position), waited_ms = self._reached(), int(
            1000 * (time.monotonic() - self._waiting_since)
        )
        pending_batch = BatchProgress(
            batch_id + 1, datetime.now(UTC).isoformat(), waited_ms, position, position
        )
        if not self._store([pending_batch], batch_id):
            self._waiting_since = time.monotonic()

    def readings(self) -> DataFrame:
        """Return all recorded metrics."""
        return self._table.read(if_new=_METRICS_SCHEMA)

    def _reached(self) -> tuple[int, dict]:
        metadata = self._table.notes()
        return metadata.get("batch_id", -1), metadata.get(_POSITION, {})

    def _store(self, batches: Sequence[BatchProgress], last_batch_id: int) -> bool:
        """Append the batches' metrics and warn if the last batch is lagging. Return whether a backlog may remain."""
        with cached(self._rate(batches)) as metrics_df:
            metadata = {"batch_id": last_batch_id, _POSITION: batches[-1].after}
            self._table.append(metrics_df, self._table.latest() + 1, notes=metadata)
            latest_df = metrics_df.filter(col("batch_id") == batches[-1].batch_id)
            is_behind = col("is_behind")
            totals = (
                count_if(is_behind),
                F.sum(when(is_behind, col("backlog"))),
                count_if(_may_have_backlog()),
            )
            num_lagging, backlog, num_pending = latest_df.agg(*totals).first()
        if num_lagging:
            logger.warning(
                "the detector is behind on %d partitions, by %s records",
                num_lagging,
                backlog or "untold",
            )
        return num_pending > 0

    def _rate(self, batches: Sequence[BatchProgress]) -> DataFrame:
        batch_id, started_at, duration_ms = (
            lit(list(values))[col("place")] for values in list(zip(*batches))[:3]
        )
        throughput = try_divide(col("consumed") * 1000, duration_ms)
        catch_up_seconds = when(col("backlog") == 0, 0.0).otherwise(
            try_divide("backlog", throughput)
        )
        is_behind = _may_have_backlog() & (
            coalesce(catch_up_seconds, duration_ms / 1000) > self.tolerance_seconds
        )
        return self.gauge.counts(self.spark, batches).select(
            batch_id.cast("bigint").alias("batch_id"),
            "partition_no",
            started_at.cast("timestamp").alias("started_at"),
            "consumed",
            "backlog",
            throughput.alias("records_per_second"),
            catch_up_seconds.alias("catch_up_seconds"),
            is_behind.alias("is_behind"),
        )


def _may_have_backlog() -> Column:
    return ~col("backlog").eqNullSafe(0)


def _is_after_position(position: dict) -> Column:
    if not position:
        return lit(True)
    offset = col("record_offset")
    last_offset = position["record_offset"]
    return (offset > last_offset) | (
        (offset == last_offset) & (col("partition_no") > position["partition_no"])
    )


def monitored_detector_job(
    records: DataFrame,
    topics: Topics,
    output: str,
    monitor: BacklogMonitor,
    limits: Limits = Limits(),
) -> StreamJob:
    """Build a `detector_job` with the backlog monitor attached to its detector stage."""
    max_position = F.max(struct(*RECORD_ORDER))
    observed_df = records.observe(
        _POSITION, *(max_position[name].alias(name) for name in RECORD_ORDER)
    )
    [[detector_stage]] = detector_job(observed_df, topics, output, limits).waves
    return StreamJob(
        records.sparkSession, [replace(detector_stage, watch=monitor.check)]
    )
