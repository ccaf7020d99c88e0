SELECT start_ms, count(*) AS alerts, count(DISTINCT code) AS codes,
       count(DISTINCT code) FILTER (alert_type = 'price' AND isfinite(rate) AND rate > 0) AS rising_codes,
       count(DISTINCT code) FILTER (alert_type = 'price' AND isfinite(rate) AND rate < 0) AS falling_codes
FROM (SELECT *, $minute_ms - 60000 * unnest(range(5)) AS start_ms FROM $timed_alerts)
GROUP BY start_ms
