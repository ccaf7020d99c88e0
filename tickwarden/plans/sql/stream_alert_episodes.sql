WITH spaced AS (
    SELECT *, raw_timestamp - lag(raw_timestamp) OVER (PARTITION BY code ORDER BY raw_timestamp) AS quiet_ms
    FROM $timed_alerts
),
numbered AS (
    SELECT *, count(*) FILTER (quiet_ms > 300000) OVER (PARTITION BY code ORDER BY raw_timestamp) AS episode FROM spaced
)
SELECT code, min(raw_timestamp) AS start_ms, max(raw_timestamp) AS end_ms, count(*) AS alerts,
       count(*) FILTER (alert_type = 'price') AS price_alerts, count(*) FILTER (alert_type = 'volume') AS volume_alerts
FROM numbered
GROUP BY code, episode
