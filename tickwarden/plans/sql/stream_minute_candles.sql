SELECT code, $minute_ms AS minute_ms,
       first(trade_price ORDER BY raw_timestamp, record_offset, partition_no) AS open_price,
       max(trade_price) AS high_price, min(trade_price) AS low_price,
       last(trade_price ORDER BY raw_timestamp, record_offset, partition_no) AS close_price,
       sum(trade_volume) AS volume, count(*) AS ticks
FROM $narrow_records
WHERE is_tick AND trade_price > 0 AND trade_volume > 0 AND raw_timestamp IS NOT NULL
GROUP BY ALL
