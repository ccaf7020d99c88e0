"""Shared helpers for reading the plans' input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.settings import configure_json_parsing
from tickwarden.sources import tables


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON payloads. A plan may be given any session, so this also configures JSON parsing."""
    return tables.read_payloads(configure_json_parsing(spark), data_dir, table_name)
