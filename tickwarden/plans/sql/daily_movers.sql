WITH closes AS (
    SELECT code, $trade_date AS trade_date, last(trade_price ORDER BY raw_timestamp, seq) AS close_price,
           sum(trade_price * trade_volume) AS turnover
    FROM $real_trades
    GROUP BY ALL
)
SELECT today.trade_date, today.code, today.close_price, before.close_price AS previous_close,
       (today.close_price - previous_close) / previous_close * 100 AS change_pct, today.turnover,
       CAST(row_number() OVER (PARTITION BY today.trade_date ORDER BY abs(change_pct) DESC, today.code) AS INT) AS place
FROM closes today JOIN closes before ON before.code = today.code AND before.trade_date = today.trade_date - 1
