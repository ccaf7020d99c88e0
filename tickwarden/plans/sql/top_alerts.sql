WITH best_per_code AS (
    SELECT *, $trade_date AS trade_date
    FROM $timed_alerts
    WHERE isfinite(rate) AND alert_type IN ('price', 'volume')
    QUALIFY row_number() OVER (PARTITION BY trade_date, alert_type, code ORDER BY abs(rate) DESC, alert_id) = 1
)
SELECT trade_date, alert_type,
       CAST(row_number() OVER (PARTITION BY trade_date, alert_type ORDER BY abs(rate) DESC, alert_id) AS INT) AS place,
       alert_id, code, rate
FROM best_per_code
QUALIFY place <= 10
