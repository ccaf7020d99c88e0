"""Track each stage's passed, skipped and rejected records in audit tables and in the log.

A stage counts the same micro-batch that it processes, and commits the counts only after its output is written.
Totals are versioned by batch id, so a failed delivery is never counted and a replayed batch counts once.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.storage.tables import AppendTable, VersionedTable, cached

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("received", "passed", "skipped", "rejected")
_LAST_ID_COLUMNS = ("last_passed_id", "last_rejected_id")
_TOTALS_SCHEMA = ", ".join(
    [
        "stage string",
        *(f"{name} bigint" for name in (*_COUNT_COLUMNS, *_LAST_ID_COLUMNS)),
    ]
)
_MAX_LOGGED_CHARS = 200


def aggregate_stage_counts(
    stage: str,
    id_col: str,
    record_col: Column | str,
    passed: Column,
    rejected: Column | bool = False,
    skipped: Column | bool = False,
) -> Column:
    """Build the aggregate of one stage's counts. `passed`, `rejected` and `skipped` must be mutually exclusive.

    `id_col` holds the row ids, and `record_col` is the value logged for a row. Rejected rows need a `reason`.
    """
    rejected = lit(rejected)
    skipped = lit(skipped)
    passed_id = when(passed, col(id_col))
    rejected_id = when(rejected, col(id_col))

    def preview_latest_record(ids: Column) -> Column:
        return substring(
            make_valid_utf8(max_by(record_col, ids).cast("string")),
            1,
            _MAX_LOGGED_CHARS,
        )

    return struct(
        lit(stage).alias("stage"),
        count_if(passed | skipped | rejected).alias("received"),
        count_if(passed).alias("passed"),
        count_if(skipped).alias("skipped"),
        count_if(rejected).alias("rejected"),
        F.max(passed_id).alias("last_passed_id"),
        F.max(rejected_id).alias("last_rejected_id"),
        preview_latest_record(passed_id).alias("last_passed"),
        preview_latest_record(rejected_id).alias("last_rejected"),
        max_by("reason", rejected_id).alias("reason"),
    )


class AuditTables:
    """The `<output>/totals` and `<output>/quarantine` tables of one streaming query.

    There is one totals row for each of the `count_exprs`. `select_rejected` returns a micro-batch's rows to quarantine.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        count_exprs: Sequence[Column],
        select_rejected: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._tallies = count_exprs
        self._refused = select_rejected
        self._totals = _totals_table(spark, output)
        self._quarantine = AppendTable(spark, f"{output}/quarantine")

    @contextmanager
    def booking(self, batch: DataFrame, batch_id: int) -> Iterator[bool]:
        """Cache the batch for the `with` block to deliver, and record it on success. Yields whether it is new."""
        with cached(batch):
            stage_counts = batch.agg(*self._tallies).first()
            is_new = not self._totals.has(batch_id)
            try:
                yield is_new
            except Exception:
                for counts in (counts for counts in stage_counts if counts.passed):
                    logger.warning(
                        "%s, batch %d: delivery of %d records failed",
                        counts.stage,
                        batch_id,
                        counts.passed,
                    )
                raise
            if is_new:
                # After the first batch, only batches with rejected records add a quarantine directory.
                if batch_id == 0 or any(counts.rejected for counts in stage_counts):
                    self._quarantine.append(self._refused(batch), batch_id)
                self._add(stage_counts, batch_id)

    def _add(self, stage_counts: Sequence[Row], batch_id: int) -> None:
        previous = self._totals.notes()
        totals = {
            counts.stage: _add_to_totals(previous.get(counts.stage, {}), counts)
            for counts in stage_counts
        }
        rows = pa.Table.from_pylist(
            list(totals.values()), to_arrow_schema(StructType.fromDDL(_TOTALS_SCHEMA))
        )
        self._totals.replace(
            self._spark.createDataFrame(rows).coalesce(1),
            version=batch_id,
            notes=totals,
        )
        for counts in stage_counts:
            log_prefix = f"{counts.stage}, batch {batch_id}"
            delivered = totals[counts.stage]["passed"]
            if counts.passed:
                logger.info(
                    "%s: %d delivered so far, the latest %r",
                    log_prefix,
                    delivered,
                    counts.last_passed,
                )
            if counts.rejected:
                example = f"{counts.last_rejected!r} at {counts.last_rejected_id} ({counts.reason})"
                logger.warning(
                    "%s: %d records quarantined, such as %s",
                    log_prefix,
                    counts.rejected,
                    example,
                )


def read_totals(spark: SparkSession, output: str, *stages: str) -> DataFrame:
    """Return the current totals of `stages` under `output`, with zeros for stages that have not processed a batch.

    The last ids refer to the stage's input: frame ids, which file-based topics preserve, or broker offsets.
    """
    stages_df = spark.createDataFrame(pa.table({"stage": stages}))
    return stages_df.join(
        _totals_table(spark, output).read(if_new=_TOTALS_SCHEMA), "stage", "left"
    ).fillna(0, _COUNT_COLUMNS)


def _totals_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/totals")


def _add_to_totals(totals: dict, counts: Row) -> dict:
    sums = {name: totals.get(name, 0) + counts[name] for name in _COUNT_COLUMNS}
    last_ids = {
        name: max({totals.get(name), counts[name]} - {None}, default=None)
        for name in _LAST_ID_COLUMNS
    }
    return {"stage": counts.stage} | sums | last_ids
