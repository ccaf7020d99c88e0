WITH moves AS (
    SELECT code, $trade_date AS trade_date,
           ln(trade_price / lag(trade_price) OVER (PARTITION BY code, trade_date ORDER BY raw_timestamp, seq)) AS change
    FROM $real_trades
)
SELECT code, trade_date, count(*) AS return_count, sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS max_abs_return
FROM moves
WHERE change IS NOT NULL
GROUP BY ALL
