SELECT lag(record_ts) OVER (ORDER BY record_ts) AS last_before, record_ts AS first_after,
       (epoch_us(first_after) - epoch_us(last_before)) // 1000 AS gap_ms
FROM (SELECT DISTINCT record_ts FROM narrow_topic)
QUALIFY epoch_us(first_after) - epoch_us(last_before) > 60000000
