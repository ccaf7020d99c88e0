WITH heard AS (SELECT * FROM tick_history WHERE code IS NOT NULL AND raw_timestamp IS NOT NULL)
SELECT code, max(raw_timestamp) OVER earlier AS from_ms, raw_timestamp AS until_ms, seq AS resumed_seq
FROM heard
WINDOW earlier AS (PARTITION BY code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY until_ms - from_ms > 600000
UNION ALL
SELECT code, max(raw_timestamp), NULL, NULL
FROM heard
GROUP BY code
HAVING (SELECT max(raw_timestamp) FROM heard) - max(raw_timestamp) > 600000
