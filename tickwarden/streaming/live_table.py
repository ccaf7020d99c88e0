"""Merge-on-read tables maintained by streaming upserts.

These tables must accept arbitrarily late records, so no watermark could ever evict their
state. The table itself is the state instead. Each micro-batch is reduced to changes, which are appended
to the stored rows and merged on read, so the cost of a batch stays constant throughout the day.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from tickwarden.functions.times import day_bucket, minute_of_day
from tickwarden.storage.tables import VersionedTable, cached
from tickwarden.streaming.job import TRIGGER_EVERY_MINUTE, Stage
from tickwarden.streaming.new_alerts import filter_new_alerts

DAY, MINUTE = "day_bucket", "minute_of_day"


@dataclass(frozen=True)
class LiveTable:
    """The table `<output>/<name>`, with schema `fields`, partitioned by the day of the `time` column.

    `changes` turns a micro-batch into table rows, and `merge` combines related rows regardless of their
    order. If changes depend on the table, `revise` receives them with the stored rows for the same minutes.
    """

    name: str
    fields: str
    changes: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    time: str | None = None
    revise: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def stage(
        self, stream: DataFrame, output: str, *, each_alert_once: bool = False
    ) -> Stage:
        """Build the stage that upserts into the table. With `each_alert_once`, apply `filter_new_alerts` first."""
        upsert = self.upserter(
            stream.sparkSession, output, each_alert_once=each_alert_once
        )
        return Stage(
            self.name, stream.writeStream.foreachBatch(upsert), TRIGGER_EVERY_MINUTE
        )

    def upserter(
        self, spark: SparkSession, output: str, *, each_alert_once: bool = False
    ) -> Callable[[DataFrame, int], None]:
        """Return the `foreachBatch` function that `stage` uses to upsert a micro-batch."""
        table = self._table(spark, output)

        def upsert(batch: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                return
            batch, metadata = (
                filter_new_alerts(batch, batch_id, table.notes(), output)
                if each_alert_once
                else (batch, None)
            )

            def commit_changes(changes: DataFrame) -> None:
                table.accumulate(
                    self._filed(changes), self._merged, batch_id, notes=metadata
                )

            if self.revise is None:
                commit_changes(self.changes(batch))
                return
            with cached(self.changes(batch)) as changes:
                commit_changes(
                    self.revise(
                        changes,
                        self.merge(
                            stored_alongside(table, self._filed(changes), self.fields)
                        ),
                    )
                )

        return upsert

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Return the table's current rows, with all changes merged."""
        return self.merge(self._table(spark, output).read(if_new=self.fields))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._filed(self.merge(df))

    def _filed(self, df: DataFrame) -> DataFrame:
        return bucket_and_sort_by_time(df, self.time) if self.time else df

    def _table(self, spark: SparkSession, output: str) -> VersionedTable:
        return VersionedTable(
            spark, f"{output}/{self.name}", partition_by=DAY if self.time else None
        )


def bucket_and_sort_by_time(df: DataFrame, time: str) -> DataFrame:
    """Add day and minute columns and sort partitions by them, so Parquet statistics allow data skipping by minute."""
    return df.withColumns(
        {DAY: day_bucket(time), MINUTE: minute_of_day(time)}
    ).sortWithinPartitions(DAY, MINUTE)


def stored_alongside(table: VersionedTable, filed: DataFrame, fields: str) -> DataFrame:
    """Read the rows whose day and minute of day each occur in `filed`, an output of `bucket_and_sort_by_time`."""
    days, minutes = filed.agg(collect_set(DAY), collect_set(MINUTE)).first()
    stored = table.read(buckets=days, if_new=f"{fields}, {MINUTE} int")
    return stored.filter(f"{MINUTE} IN ({', '.join(map(str, minutes)) or 'NULL'})")
