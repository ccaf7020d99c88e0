WITH traded AS (
    SELECT code, count(*) AS n, list(seq ORDER BY seq) AS ids, list(raw_timestamp ORDER BY seq) AS times
    FROM $usable_ticks
    GROUP BY code
)
SELECT code, partition_no IS NOT NULL AS listed, coalesce(n, 0) AS ticks, greatest(coalesce(n, 0) - 50, 0) AS judged,
       ids[51] AS first_judged_seq, times[51] - times[1] AS warmup_ms
FROM traded FULL JOIN markets USING (code)
