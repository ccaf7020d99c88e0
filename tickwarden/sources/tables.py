"""Schemas and readers for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwarden import settings
from tickwarden.storage.files import Location

_TOPIC_RECORD_SCHEMA = (
    "record_offset bigint, partition_no int, topic string, record_ts timestamp, ts_type int, "
    "record_key binary, record_value binary"
)

# Spark's input splits are at least a few megabytes, but far less compressed JSON is enough to keep a task busy.
_BYTES_PER_SPLIT = 3 << 20
_MIN_BYTES_PER_PARSE_TASK = 128 << 10

SCHEMAS = {
    "markets": "code string, partition_no int, buffer_size int, z_limit double, ratio_limit double, pct_limit double",
    "feed_frames": "frame_id bigint, session_id bigint, received_at timestamp, payload string",
    "raw_topic": _TOPIC_RECORD_SCHEMA,
    "narrow_topic": _TOPIC_RECORD_SCHEMA,
    "alert_topics": _TOPIC_RECORD_SCHEMA,
    "landed_lines": "file_name string, line_text string",
    "tick_history": (
        "seq bigint, code string, trade_price double, trade_volume double, raw_timestamp bigint, tick_ts timestamp"
    ),
    "alert_history": (
        "alert_id bigint, code string, trade_price double, trade_volume double, alert_type string, rate double, "
        "raw_timestamp bigint, tick_ts timestamp, useful boolean"
    ),
    "delivery_reports": (
        "report_id bigint, run_id bigint, topic string, code string, sent_at timestamp, reported_at timestamp, "
        "error_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON payloads, partitioned for parallel parsing even if it is highly compressed."""
    return _repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files, oldest first, in micro-batches of bounded size."""
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", settings.micro_batch_bytes(spark))
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in storage order. Jobs that depend on arrival order should use `replay`."""
    path = table_path(data_dir, name)
    return _repartition_for_parsing(stream_files(spark, path, SCHEMAS[name]), path)


def _repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small to give each core an input split. Large tables are returned unchanged."""
    spark = df.sparkSession
    size_bytes = Location(spark, path).size()
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_PARSE_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _BYTES_PER_SPLIT
        else df
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the named table's declared columns, raising `ValueError` if any is missing or has the wrong type."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"the input does not have the schema of {name}: {'; '.join(mismatches)}"
        )
    return df.select(*expected_schema.names)
