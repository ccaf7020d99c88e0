"""Read and restore directories of landed JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every line in the directory as `file_name` and `line_text`, including blank and malformed lines."""
    lines = spark.read.text(landing_dir, lineSep="\n")
    return lines.select(col("_metadata.file_name"), col("value").alias("line_text"))


def restore_landed(lines: DataFrame, landing_dir: str) -> None:
    """Write archived lines (`line_text`) to a new directory of JSON Lines files."""
    # Replace embedded LF with CR: JSON treats them the same, but CR is not a line separator here.
    lines.select(replace("line_text", lit("\n"), lit("\r"))).write.text(
        landing_dir, lineSep="\n"
    )
