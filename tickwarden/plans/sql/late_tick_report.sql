WITH delays AS (
    SELECT code, seq, max(raw_timestamp) OVER earlier - raw_timestamp AS delay
    FROM tick_history
    WHERE code IS NOT NULL AND raw_timestamp IS NOT NULL
    WINDOW earlier AS (PARTITION BY code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT code, count(*) AS ticks, count(*) FILTER (delay > 0) AS late, count(*) FILTER (delay = 0) AS tied,
       count(*) FILTER (delay > 60000) AS late_over_minute, max(delay) FILTER (delay > 0) AS max_delay_ms,
       first(seq ORDER BY delay DESC, seq) FILTER (delay > 0) AS worst_seq
FROM delays
GROUP BY code
