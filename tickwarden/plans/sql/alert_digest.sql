SELECT CAST(3 - bit_count(grouping(trade_date, code, alert_type)) AS INT) AS depth, trade_date, code, alert_type,
       count(*) AS alerts, min(raw_timestamp) AS first_ms, max(raw_timestamp) AS last_ms,
       max(abs(rate)) FILTER (isfinite(rate)) AS max_abs_rate
FROM (SELECT DISTINCT *, $trade_date AS trade_date FROM alert_history)
GROUP BY ROLLUP (trade_date, code, alert_type)
HAVING count(*) > 0
