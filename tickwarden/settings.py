"""Session settings that the library reads, and a session builder for its own entry points."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tickwarden.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tickwarden.maxBroadcastBytes"
MICRO_BATCH_ROWS = "spark.tickwarden.microBatchRows"
STREAM_PARTITIONS = "spark.tickwarden.streamPartitions"

# Tick rows are small, so the row limit on Arrow batches is enough. With a byte limit, Spark recomputes the
# batch size after every row, which takes longer than sorting and evaluating the batch.
UNLIMITED_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

# Without this setting, Spark rejects JSON objects with duplicate keys; there is no per-call option.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A single task processes this many rows in less time than it takes to plan a split.
_MIN_SKEW_THRESHOLD_ROWS = 100_000
# A key counts as skewed once it exceeds the average rows per core by this factor.
_SKEW_FACTOR = 1.5
_MAX_CHUNK_ROWS = 100_000
# Estimated row size in compressed Parquet, for sources that are throttled by bytes.
_STORED_BYTES_PER_ROW = 24


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def skew_threshold_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is split to avoid overloading a task or leaving cores idle."""
    rows_per_core = total_rows / spark.sparkContext.defaultParallelism
    return min(
        max_group_rows(spark),
        max(_MIN_SKEW_THRESHOLD_ROWS, int(_SKEW_FACTOR * rows_per_core)),
    )


def max_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to aggregate at a time within a micro-batch."""
    return min(max_group_rows(spark), _MAX_CHUNK_ROWS)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(16 << 20)))


def micro_batch_rows(spark: SparkSession) -> int:
    """Return the number of backlog rows to read per micro-batch. The default scales with the cluster."""
    default = min(250_000 * spark.sparkContext.defaultParallelism, 50_000_000)
    return int(spark.conf.get(MICRO_BATCH_ROWS, str(default)))


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the `micro_batch_rows` limit in estimated bytes, for Parquet file streams."""
    return micro_batch_rows(spark) * _STORED_BYTES_PER_ROW


def stream_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for a new stream.

    Every partition is committed in each micro-batch, so the default is one per core. The checkpoint fixes the
    count, so under dynamic allocation, where the initial core count is unrepresentative, the default is
    `spark.sql.shuffle.partitions`.
    """
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    default = (
        spark.conf.get("spark.sql.shuffle.partitions")
        if is_dynamic
        else spark.sparkContext.defaultParallelism
    )
    return int(spark.conf.get(STREAM_PARTITIONS, str(default)))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply the settings to the session, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def configure_json_parsing(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys for the rest of the session. Call this from entry points, never from transforms."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the Spark UI disabled. Master and resource sizing are left to `spark-submit`."""
    base_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column makes micro-batch planning several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        ALLOW_DUPLICATE_JSON_KEYS: "true",
        **UNLIMITED_ARROW_BATCH_CONF,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**base_conf, **(settings or {})})
        .getOrCreate()
    )
