SELECT file_name, timezone('UTC', try_strptime(file_name[:15], '%Y%m%d_%H%M%S')) AS saved_at, count(*) AS line_count,
       count(*) FILTER (NOT is_tick) AS bad_lines, count(DISTINCT code) FILTER (is_tick) AS codes,
       min(raw_timestamp) FILTER (is_tick) AS first_ms, max(raw_timestamp) FILTER (is_tick) AS last_ms,
       CAST(sum(strlen(line_text) + 1) AS BIGINT) AS file_bytes
FROM $landed_messages
GROUP BY file_name
