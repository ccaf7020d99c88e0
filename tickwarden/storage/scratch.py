"""Scratch space in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwarden.storage.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or `scratch_scope` exits."""
    parent = _scope_dir.get() or _get_application_dir(
        spark.sparkContext.applicationId, _get_shared_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    with Location(
        spark, new_scratch_path(spark, "scope")
    ).created_for_now() as scope_dir:
        token = _scope_dir.set(scope_dir.path)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame to a scratch table and read it back, truncating its lineage."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_measure(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the size in bytes. Compression and dictionary encoding are off for accuracy."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    return spark.read.schema(df.schema).parquet(path), Location(spark, path).size()


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return tempfile.gettempdir()


@functools.cache
def _get_application_dir(application_id: str, shared_folder: str) -> str:
    app_dir = (
        Location(SparkSession.active(), shared_folder)
        / f"tickwarden-{application_id}-{uuid.uuid4().hex[:8]}"
    )
    app_dir.create_until_exit()
    return app_dir.path
