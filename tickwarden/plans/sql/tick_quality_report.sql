SELECT $trade_date AS trade_date,
       count(*) AS row_count,
       count(*) FILTER (code IS NULL) AS null_code,
       count(code) FILTER (code NOT IN (SELECT code FROM markets)) AS unlisted_code,
       count(*) FILTER (isfinite(trade_price) IS NOT TRUE) AS bad_price,
       count(*) FILTER (isfinite(trade_volume) IS NOT TRUE) AS bad_volume,
       count(*) FILTER (isfinite(trade_price) AND trade_price <= 0) AS nonpositive_price,
       count(*) FILTER (isfinite(trade_volume) AND trade_volume <= 0) AS nonpositive_volume,
       count(*) FILTER (epoch_us(tick_ts) IS DISTINCT FROM floor(raw_timestamp / 1000) * 1000000) AS time_mismatch,
       count(code) FILTER (isfinite(trade_price) AND isfinite(trade_volume)) AS usable
FROM tick_history
GROUP BY trade_date
