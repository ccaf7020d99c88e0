SELECT seq, code, raw_timestamp, count(*) OVER recent AS window_ticks, avg(trade_price) OVER recent AS mean_price,
       (trade_price - mean_price) / mean_price * 100 AS rate
FROM $real_trades
WINDOW recent AS (PARTITION BY code ORDER BY raw_timestamp RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING)
QUALIFY abs(rate) >= 1.5
