SELECT session_id, min(received_at) AS opened_at, max(received_at) AS closed_at, count(*) AS frames,
       count(*) FILTER (frame_class = 'unreadable') AS unreadable, count(*) FILTER (frame_class = 'no_code') AS no_code,
       count(*) FILTER (frame_class = 'snapshots') AS snapshots, count(*) FILTER (frame_class = 'unlisted') AS unlisted,
       count(*) FILTER (frame_class = 'incomplete') AS incomplete, count(*) FILTER (frame_class = 'ticks') AS ticks,
       count(DISTINCT code) FILTER (frame_class = 'ticks') AS codes
FROM $classified_frames
GROUP BY session_id
