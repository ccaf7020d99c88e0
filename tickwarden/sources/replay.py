"""Replay stored rows as a stream in arrival order, for running streaming jobs on historical data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tickwarden import settings
from tickwarden.sources.topics import RECORD_ORDER
from tickwarden.storage.tables import AppendTable

# Sort columns that reproduce each table's original arrival order.
ARRIVAL_ORDER = {
    "feed_frames": ("frame_id",),
    "raw_topic": RECORD_ORDER,
    "narrow_topic": RECORD_ORDER,
    "alert_topics": RECORD_ORDER,
    "tick_history": ("seq",),
    "alert_history": ("alert_id",),
}

_MIN_BATCHES = 2
_MIN_ROWS_PER_FILE = 10_000
# The file stream source tracks every file it has read, so cap the file count and write larger files instead.
_MAX_FILES = 200_000


def replay(df: DataFrame, order_by: Sequence[str], staging_dir: str) -> DataFrame:
    """Stream the rows so that each micro-batch contains the next range of `order_by`.

    A table's files are unordered, so the rows are first range-partitioned and written to `staging_dir`.
    Later calls reuse the staged files, which lets a job resume from its checkpoint.
    """
    spark = df.sparkSession
    staging_table = AppendTable(spark, staging_dir)
    if staging_table.latest() < 0:
        total_rows = df.count()
        cores = spark.sparkContext.defaultParallelism
        num_batches = max(
            _MIN_BATCHES, math.ceil(total_rows / settings.micro_batch_rows(spark))
        )
        files_per_batch = max(
            1,
            min(
                cores,
                total_rows // _MIN_ROWS_PER_FILE // num_batches,
                _MAX_FILES // num_batches,
            ),
        )
        # Break ties by input partition ID so that heavily duplicated rows are spread across write tasks.
        partitioned = df.withColumn("_tie", spark_partition_id())
        partitioned = partitioned.repartitionByRange(
            num_batches * files_per_batch, *order_by, "_tie"
        ).drop("_tie")
        staging_table.append(
            partitioned, 0, notes={"files_per_batch": files_per_batch}, ordered=True
        )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", staging_table.notes()["files_per_batch"]
    )
    return reader.parquet(f"{staging_dir}/{staging_table.label}=*")
