SELECT code, floor(raw_timestamp / 3600000) AS hour_no, sum(trade_volume) AS volume,
       last(trade_price ORDER BY raw_timestamp, seq) AS close_price
FROM $real_trades
GROUP BY ALL
