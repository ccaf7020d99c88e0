"""Deduplicate archived alerts across micro-batches with a high-water mark instead of per-alert state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickwarden.storage.tables import AppendTable

logger = logging.getLogger(__name__)

_HIGH_WATER_MARK_KEY = "last_alert_id"


def filter_new_alerts(
    batch: DataFrame, batch_id: int, metadata: dict, output: str
) -> tuple[DataFrame, dict]:
    """Return the alerts above the high-water mark, and the metadata to commit with the resulting changes.

    Ids increase in order of first arrival, so an id equal to the mark is a duplicate. So is a lower id,
    unless its file arrived late. Rows with lower ids are saved to `<output>/overtaken`, with a warning.
    """
    last_id = metadata.get(_HIGH_WATER_MARK_KEY)
    is_out_of_order = col("alert_id") < lit(last_id)
    max_id, out_of_order_count = batch.agg(
        F.max("alert_id"), count_if(is_out_of_order)
    ).first()
    if last_id is None:
        return batch, {_HIGH_WATER_MARK_KEY: max_id}
    if out_of_order_count:
        out_of_order_alerts_table(batch.sparkSession, output).append(
            batch.filter(is_out_of_order), batch_id
        )
        logger.warning(
            "batch %d: %d alerts came out of order; see %s/overtaken",
            batch_id,
            out_of_order_count,
            output,
        )
    return batch.filter(col("alert_id") > last_id), {
        _HIGH_WATER_MARK_KEY: last_id if max_id is None else max(last_id, max_id)
    }


def out_of_order_alerts_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of alerts that a job skipped because they arrived after alerts with higher ids."""
    return AppendTable(spark, f"{output}/overtaken")
