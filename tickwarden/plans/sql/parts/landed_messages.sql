WITH payloads AS (SELECT *, line_text AS body FROM landed_lines)
SELECT * REPLACE (time_member AS raw_timestamp, is_tick AND time_member IS NOT NULL AS is_tick) FROM $members
