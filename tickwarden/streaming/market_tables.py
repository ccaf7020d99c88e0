"""One-minute candles and latest quotes, maintained incrementally from the tick topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tickwarden.functions.json_values import STRING
from tickwarden.functions.times import MINUTE_MS, floor_to_period
from tickwarden.sources.ticks import (
    filter_accepted,
    decode_messages,
    decode_narrow,
    filter_executed_trades,
)
from tickwarden.sources.topics import RECORD_ORDER
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.live_table import LiveTable

_TRADE_ORDER = ("raw_timestamp", *RECORD_ORDER)
_TRADE_TYPE = "struct<raw_timestamp: bigint, record_offset: bigint, partition_no: int, trade_price: double>"
_QUOTE_COLUMNS = (
    "trade_price",
    "trade_volume",
    "raw_timestamp",
    "market_state",
    "partition_no",
    "record_offset",
)


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("code", "minute_ms").agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
    )


def _aggregate_candles(trades: DataFrame) -> DataFrame:
    trade = struct(*_TRADE_ORDER, "trade_price")
    single_trade_candles = trades.withColumns(
        {
            "minute_ms": floor_to_period("raw_timestamp", MINUTE_MS),
            "first_trade": trade,
            "last_trade": trade,
            "high_price": col("trade_price"),
            "low_price": col("trade_price"),
            "volume": col("trade_volume"),
            "ticks": lit(1),
        }
    )
    return _merge_candles(single_trade_candles)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest = max_by(struct(*_QUOTE_COLUMNS), struct(*_TRADE_ORDER))
    return quotes.groupBy("code").agg(latest.alias("quote")).select("code", "quote.*")


_CANDLES = LiveTable(
    "candles",
    f"code string, minute_ms bigint, first_trade {_TRADE_TYPE}, last_trade {_TRADE_TYPE}, "
    "high_price double, low_price double, volume double, ticks bigint",
    changes=_aggregate_candles,
    merge=_merge_candles,
    time="minute_ms",
)
_QUOTES = LiveTable(
    "quotes",
    "code string, trade_price double, trade_volume double, raw_timestamp bigint, market_state string, "
    "partition_no int, record_offset bigint",
    changes=_get_latest_quotes,
    merge=_get_latest_quotes,
)


def candles_job(records: DataFrame, output: str) -> StreamJob:
    """Upsert one-minute candles from the narrow topic. A late tick updates the candle for its minute."""
    trades = filter_executed_trades(decode_narrow(records)).select(
        "code", "trade_price", "trade_volume", *_TRADE_ORDER
    )
    return StreamJob(records.sparkSession, [_CANDLES.stage(trades, output)])


def read_candles(spark: SparkSession, output: str) -> DataFrame:
    """Return one candle per code and minute with trades."""
    return _CANDLES.read(spark, output).select(
        "code",
        "minute_ms",
        col("first_trade.trade_price").alias("open_price"),
        "high_price",
        "low_price",
        col("last_trade.trade_price").alias("close_price"),
        "volume",
        "ticks",
    )


def quotes_job(records: DataFrame, output: str) -> StreamJob:
    """Upsert each code's latest quote from the raw topic. A late tick never replaces a newer one."""
    quotes = filter_accepted(
        decode_messages(records, "record_value", market_state=STRING)
    ).select("code", *_QUOTE_COLUMNS)
    return StreamJob(records.sparkSession, [_QUOTES.stage(quotes, output)])


def read_quotes(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest quote for each code, with the partition and offset of its source record."""
    return _QUOTES.read(spark, output)
