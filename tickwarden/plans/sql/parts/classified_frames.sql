WITH payloads AS (SELECT *, payload AS body FROM feed_frames)
SELECT *, CASE WHEN doc IS NULL THEN 'unreadable'
               WHEN code IS NULL THEN 'no_code'
               WHEN stream_type = 'SNAPSHOT' THEN 'snapshots'
               WHEN code NOT IN (SELECT code FROM markets) THEN 'unlisted'
               WHEN NOT is_tick OR time_member IS NULL THEN 'incomplete'
               ELSE 'ticks' END AS frame_class
FROM $members
