SELECT code, width_ms, CAST(floor(raw_timestamp / width_ms) AS BIGINT) * width_ms AS start_ms,
       first(trade_price ORDER BY raw_timestamp, seq) AS open_price, max(trade_price) AS high_price,
       min(trade_price) AS low_price, last(trade_price ORDER BY raw_timestamp, seq) AS close_price, count(*) AS ticks,
       sum(trade_volume) AS volume, sum(trade_price * trade_volume) / sum(trade_volume) AS vwap
FROM (SELECT *, CAST(unnest([60000, 3600000, 86400000]) AS BIGINT) AS width_ms FROM $real_trades)
GROUP BY ALL
