"""A detector that evaluates ticks in event-time order, with an allowed lateness for out-of-order ticks.

A hot code can have too many pending ticks for one state entry, and Spark's watermark is
neither per code nor independent of batch boundaries. The state is therefore a table of pending
ticks and buffers, and each micro-batch runs the batch operators, which split hot codes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add, when

from tickwarden.detector.batch import (
    BUFFER_FIELDS,
    buffer_columns,
    evaluate_ticks,
    explode_alerts,
)
from tickwarden.detector.rules import Limits
from tickwarden.functions.numbers import max_of
from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.blocks import with_running_totals
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import with_key_aggregates
from tickwarden.sources.ticks import filter_timestamped_ticks
from tickwarden.storage.scratch import scratch_scope, stage
from tickwarden.storage.tables import AppendTable, VersionedTable
from tickwarden.streaming.job import Stage, StreamJob

ALLOWED_LATENESS_MS = MINUTE_MS

_TRIGGERS_PER_LATENESS_WINDOW = 2
_TICK_COLUMNS = ("seq", "code", "trade_price", "trade_volume", "raw_timestamp")
_TICK_SCHEMA = "seq bigint, code string, trade_price double, trade_volume double, raw_timestamp bigint"
_ALERT_SCHEMA = f"{_TICK_SCHEMA}, alert_type string, rate double"
_TRADE_ORDER = ("raw_timestamp", "seq")


class EventTimeDetector:
    """An event-time detector that stores its state, alerts and late ticks in tables under `output`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        limits: Limits = Limits(),
        wait_ms: int = ALLOWED_LATENESS_MS,
    ):
        self.limits = limits
        self.wait_ms = wait_ms
        self._state = VersionedTable(spark, f"{output}/state")
        self._alerts = AppendTable(spark, f"{output}/alerts")
        self._late = AppendTable(spark, f"{output}/late")
        self._closing_alerts = VersionedTable(spark, f"{output}/closing_alerts")

    def job(self, archive: DataFrame) -> StreamJob:
        """Evaluate a stream of archive rows arriving in `seq` order, including pending ticks once the input ends."""
        writer = (
            filter_timestamped_ticks(archive)
            .select(*_TICK_COLUMNS)
            .writeStream.foreachBatch(self._advance)
        )
        # Every trigger rewrites the pending ticks, so use only a few triggers per lateness window.
        detector = Stage(
            "event-time",
            writer,
            f"{self.wait_ms // _TRIGGERS_PER_LATENESS_WINDOW} milliseconds",
        )
        return StreamJob(archive.sparkSession, [detector], at_end=self._judge_waiting)

    def alerts(self) -> DataFrame:
        """Return the alerts so far, including those of pending ticks if the input has ended."""
        finalized = self._alerts.read(if_new=_ALERT_SCHEMA)
        has_ended = self._closing_alerts.latest() == self._state.latest()
        return (
            finalized.unionByName(self._closing_alerts.read(if_new=_ALERT_SCHEMA))
            if has_ended
            else finalized
        )

    def late_ticks(self) -> DataFrame:
        """Return the ticks excluded for being more than `wait_ms` behind their code's latest event time."""
        return self._late.read(if_new=_TICK_SCHEMA)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if not self._state.has(batch_id):
            with scratch_scope(batch.sparkSession):
                self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Route late ticks to the late table, evaluate the ticks that are due, and store the rest as pending."""
        pending, buffers = self._stored_state()
        # A code's latest tick is always pending, so the pending ticks carry its max event time into this batch.
        ticks = pending.unionByName(batch)
        by_code = Grouping.measure(ticks, "code")
        with_max_times = with_key_aggregates(
            ticks, by_code, {"newest": F.max("raw_timestamp")}
        )
        with_max_times = with_running_totals(
            with_max_times,
            by_code,
            ["seq"],
            {"newest_earlier": max_of("raw_timestamp")},
        )
        deadline = try_add("raw_timestamp", lit(self.wait_ms))
        is_late = deadline < col("newest_earlier")
        is_due = deadline < col("newest")
        status = when(is_late, "late").when(is_due, "due").otherwise("waiting")
        classified = stage(
            with_max_times.select(*_TICK_COLUMNS, status.alias("status")), "event-time"
        )
        late, due, pending = (
            classified.filter(col("status") == name).drop("status")
            for name in ("late", "due", "waiting")
        )

        scan = evaluate_ticks(
            due, _TRADE_ORDER, self.limits, grouping=by_code, buffers=buffers
        ).computed_once()
        self._late.append(late, batch_id)
        self._alerts.append(explode_alerts(scan.rows), batch_id)
        buffers = scan.final_states.select("code", *buffer_columns())
        self._state.replace(
            pending.unionByName(buffers, allowMissingColumns=True), version=batch_id
        )

    def _judge_waiting(self) -> None:
        """Evaluate the pending ticks but leave them in the state, so that the stream can still be resumed."""
        pending, buffers = self._stored_state()
        alerts = explode_alerts(
            evaluate_ticks(pending, _TRADE_ORDER, self.limits, buffers=buffers).rows
        )
        self._closing_alerts.replace(alerts, version=self._state.latest())

    def _stored_state(self) -> tuple[DataFrame, DataFrame]:
        state = self._state.read(if_new=f"{_TICK_SCHEMA}, {BUFFER_FIELDS}")
        return state.filter(col("seq").isNotNull()).select(
            *_TICK_COLUMNS
        ), state.filter(col("seq").isNull())
