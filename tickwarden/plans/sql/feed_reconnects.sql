WITH sessions AS (
    SELECT session_id, min(received_at) AS opened_at, max(received_at) AS closed_at,
           epoch_us(opened_at) // 1000 AS opened_ms, epoch_us(closed_at) // 1000 AS closed_ms
    FROM feed_frames
    GROUP BY session_id
), heard AS (
    SELECT *, max(closed_ms) OVER earlier AS heard_ms
    FROM sessions
    WINDOW earlier AS (ORDER BY opened_at, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, opened_at, closed_at, greatest(opened_ms - heard_ms, 0) AS blind_ms,
       greatest(least(closed_ms, heard_ms) - opened_ms, 0) AS overlap_ms
FROM heard
WHERE heard_ms IS NOT NULL
