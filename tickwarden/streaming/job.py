"""Start, await and stop the streaming queries that make up a job."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickwarden import settings
from tickwarden.storage.files import Location

TRIGGER_IMMEDIATELY = "0 seconds"
TRIGGER_EVERY_MINUTE = "60 seconds"
_POLL_SECONDS = 1
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class Stage:
    """One streaming query. `interval` is its trigger in live mode; `watch` is called periodically with the query."""

    name: str
    writer: DataStreamWriter
    interval: str = TRIGGER_IMMEDIATELY
    watch: Callable[[StreamingQuery], None] | None = None


class StreamJob:
    """Ordered groups of stages (`waves`), where each group may read the output of earlier groups.

    Each stage has its own checkpoint, in `<checkpoint_dir>/<stage name>`.
    `at_end` is called whenever all input has been processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        *waves: Sequence[Stage],
        at_end: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.waves = waves
        self.at_end = at_end

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all available input, one group of stages at a time, and return."""
        for stages in self.waves:
            self._run(stages, checkpoint_dir, stop=None)
        if self.at_end:
            self.at_end()

    def run_live(self, checkpoint_dir: str, stop: threading.Event) -> None:
        """Run all stages concurrently until `stop` is set or one fails; after a stop, drain the remaining input."""
        self._run(
            [stage for stages in self.waves for stage in stages], checkpoint_dir, stop
        )
        self.catch_up(checkpoint_dir)

    def _run(
        self, stages: Sequence[Stage], checkpoint_dir: str, stop: threading.Event | None
    ) -> None:
        queries: list[StreamingQuery] = []

        def is_stopping() -> bool:
            return stop is not None and stop.is_set()

        def poll_queries() -> None:
            for stage, query in zip(stages, queries):
                # Stopping may abort a micro-batch with an error; the subsequent `catch_up` replays that batch.
                if (error := query.exception()) and not is_stopping():
                    raise error
                if stage.watch:
                    stage.watch(query)

        try:
            with settings.configured(self.spark, self._query_settings(checkpoint_dir)):
                for stage in stages:
                    trigger = (
                        {"processingTime": stage.interval}
                        if stop
                        else {"availableNow": True}
                    )
                    checkpoint = f"{checkpoint_dir}/{stage.name}"
                    queries.append(
                        stage.writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint
                        )
                    )
            while (
                active := [query for query in queries if query.isActive]
            ) and not is_stopping():
                active[0].awaitTermination(_POLL_SECONDS)
                poll_queries()
        finally:
            for query in queries:
                query.stop()
        poll_queries()

    def _query_settings(self, checkpoint_dir: str) -> dict[str, object]:
        """Return the Spark config for starting a query: shuffle partitions, plus defaults for unset options."""
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            **settings.UNLIMITED_ARROW_BATCH_CONF,
        }
        if Location(self.spark, checkpoint_dir).is_local():
            # On a local filesystem the default checkpoint manager spawns shell commands for every file it renames.
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                _FS_CHECKPOINT_FILE_MANAGER
            )
        partitions = {
            "spark.sql.shuffle.partitions": settings.stream_partitions(self.spark)
        }
        return settings.get_unset_defaults(self.spark, defaults) | partitions


class ProgressPoller:
    """A callable that returns a query's progress reports for non-empty micro-batches completed since the last call."""

    def __init__(self):
        self._seen, self._batch_id = None, -1

    def __call__(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        last_progress = query.lastProgress
        if last_progress is None or last_progress.timestamp == self._seen:
            return []
        reports = [
            report
            for report in query.recentProgress
            if report.batchId > self._batch_id and report.numInputRows
        ]
        self._seen, self._batch_id = last_progress.timestamp, (
            reports[-1].batchId if reports else self._batch_id
        )
        return reports


def to_parquet(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends the stream to `path` through Spark's exactly-once file sink."""
    return stream.writeStream.format("parquet").option("path", path)
