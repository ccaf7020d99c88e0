"""Full and incremental alert detection over the tick archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    first,
    lit,
    shiftright,
    sort_array,
    struct,
)

from tickwarden.detector.batch import (
    BUFFER_FIELDS,
    buffer_columns,
    detect_alerts,
    evaluate_ticks,
    explode_alerts,
)
from tickwarden.detector.rules import Limits
from tickwarden.functions.times import utc_date
from tickwarden.operators.scan import SCANNED_ROWS, Scan
from tickwarden.sources.alerts import ALERT_COLUMNS
from tickwarden.sources.tables import enforce_schema
from tickwarden.sources.ticks import is_valid_tick, trade_rejection_reason
from tickwarden.storage.scratch import scratch_scope
from tickwarden.storage.tables import AppendTable, VersionedTable

_COUNT_COLUMNS = ("ticks", "price_alerts", "volume_alerts")
_STATE_FIELDS = f"code string, ticks bigint, price_alerts bigint, volume_alerts bigint, last_seq bigint, {BUFFER_FIELDS}"
_THROUGH_SEQ_KEY = "through_seq"


def get_alert_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the alert table that a full run writes under `output`, partitioned by UTC trade date."""
    return VersionedTable(spark, f"{output}/alerts", partition_by="trade_date")


def detect_archive(
    archive: DataFrame, output: str, limits: Limits = Limits()
) -> DataFrame:
    """Run detection over the whole archive, then overwrite and return the alert table.

    Invalid ticks are written to `<output>/quarantine` with their rejection reason.
    """
    spark = archive.sparkSession
    archive = enforce_schema(archive, "tick_history")
    VersionedTable(spark, f"{output}/quarantine").replace(
        archive.filter(~is_valid_tick()).withColumn("reason", trade_rejection_reason())
    )
    alerts = detect_alerts(archive, limits=limits)
    table = get_alert_table(spark, output)
    dated_alerts = alerts.select(
        "seq", *ALERT_COLUMNS, utc_date("raw_timestamp").alias("trade_date")
    )
    table.replace(table.in_few_files(dated_alerts))
    return table.read()


class IncrementalDetector:
    """Runs detection incrementally, persisting each code's buffers in a state table under `output`.

    Each load writes its alerts before its state, tagging both with the load ID and the `seq`
    high-water mark. This makes loads idempotent and safe to retry after a failure at any point.
    """

    def __init__(self, spark: SparkSession, output: str, limits: Limits = Limits()):
        self.limits = limits
        self.alerts = AppendTable(spark, f"{output}/alerts")
        self.state = VersionedTable(spark, f"{output}/state")

    def advance(self, archive: DataFrame, through_seq: int) -> None:
        """Process the rows after the last load, up to and including `through_seq`. Older rows are not read."""
        archive = enforce_schema(archive, "tick_history")
        if self.alerts.latest() > self.state.latest():
            self._load(archive, self.alerts.notes()[_THROUGH_SEQ_KEY])
        self._load(archive, through_seq)

    def summary(self) -> DataFrame:
        """Return each code's counts, last `seq`, mean buffered price and median baseline volume."""
        sorted_volumes = sort_array("volume_baseline")
        size = F.size("volume_baseline")
        median = (
            sorted_volumes[shiftright(size - 1, 1)] / 2
            + sorted_volumes[shiftright(size, 1)] / 2
        )
        mean = aggregate(
            "prices", lit(0.0), lambda total, price: total + price
        ) / F.size("prices")
        state = self.state.read(if_new=_STATE_FIELDS)
        return state.select(
            "code",
            *_COUNT_COLUMNS,
            "last_seq",
            mean.alias("mean_price"),
            median.alias("baseline_median"),
        )

    def _load(self, archive: DataFrame, through_seq: int) -> None:
        load_id = self.state.latest() + 1
        high_water_mark = self.state.notes().get(_THROUGH_SEQ_KEY)
        if high_water_mark is not None:
            if through_seq <= high_water_mark:
                return
            archive = archive.filter(col("seq") > high_water_mark)
        previous_state = self.state.read(if_new=_STATE_FIELDS)
        new_ticks = archive.filter(col("seq") <= through_seq)
        with scratch_scope(archive.sparkSession):
            scan = evaluate_ticks(
                new_ticks, limits=self.limits, buffers=previous_state
            ).computed_once()
            self.alerts.append(
                explode_alerts(scan.rows),
                load_id,
                notes={_THROUGH_SEQ_KEY: through_seq},
            )
            self.state.replace(
                _upsert_state(previous_state, scan),
                version=load_id,
                notes={_THROUGH_SEQ_KEY: through_seq},
            )


def _upsert_state(previous_state: DataFrame, scan: Scan) -> DataFrame:
    """Upsert a load into the state, summing the counts and taking the buffers from the scan's final states."""
    state_updates = scan.final_states.select(
        "code",
        col(SCANNED_ROWS).alias("ticks"),
        col("seq").alias("last_seq"),
        struct(*buffer_columns()).alias("buffers"),
    )
    alert_counts = scan.rows.select(
        "code",
        col("price_rate").isNotNull().cast("long").alias("price_alerts"),
        col("volume_rate").isNotNull().cast("long").alias("volume_alerts"),
    )
    return (
        previous_state.select("code", *_COUNT_COLUMNS, "last_seq")
        .unionByName(state_updates, allowMissingColumns=True)
        .unionByName(alert_counts, allowMissingColumns=True)
        .groupBy("code")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
            F.max("last_seq").alias("last_seq"),
            first("buffers", ignorenulls=True).alias("buffers"),
        )
        .select("code", *_COUNT_COLUMNS, "last_seq", "buffers.*")
    )


def compute_load_boundaries(archive: DataFrame, n_loads: int) -> list[int]:
    """Split the archive into `n_loads` equal-width `seq` ranges and return their inclusive ends, or [] if empty."""
    min_seq, max_seq = archive.agg(F.min("seq"), F.max("seq")).first()
    return (
        []
        if min_seq is None
        else [
            min_seq + (max_seq - min_seq) * i // n_loads for i in range(1, n_loads + 1)
        ]
    )
