WITH waits AS (
    SELECT DISTINCT report_id, topic, to_timestamp(epoch_us(reported_at) // 3600000000 * 3600) AS hour_start,
           epoch_us(reported_at) // 1000 - epoch_us(sent_at) // 1000 AS wait_ms
    FROM delivery_reports
    WHERE error_text IS NULL AND sent_at IS NOT NULL
)
SELECT topic, hour_start, count(*) AS delivered,
       list(wait_ms ORDER BY wait_ms)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(wait_ms ORDER BY wait_ms)[(99 * count(*) + 99) // 100] AS p99_ms,
       max(wait_ms) AS max_ms, count(*) FILTER (wait_ms > 1500) AS over_timeout
FROM waits
GROUP BY topic, hour_start
