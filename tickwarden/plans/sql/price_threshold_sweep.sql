WITH sizes(buffer_size) AS (VALUES (20), (50), (200)),
limits AS (SELECT CAST(unnest([0.5, 1.5, 2.5, 5]) AS DOUBLE) AS pct_limit),
rates AS (
    SELECT code, buffer_size, avg(trade_price) OVER previous AS mean,
           (trade_price - mean) / nullif(mean, 0) * 100 AS rate
    FROM $usable_ticks, sizes
    WINDOW previous AS (PARTITION BY code, buffer_size ORDER BY seq ROWS BETWEEN buffer_size PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER previous = buffer_size
)
SELECT buffer_size, pct_limit, count(code) AS judged, count(*) FILTER (rate >= pct_limit) AS alerts_up,
       count(*) FILTER (rate <= -pct_limit) AS alerts_down,
       count(DISTINCT code) FILTER (abs(rate) >= pct_limit) AS alerting_codes
FROM (SELECT * FROM sizes, limits) LEFT JOIN rates USING (buffer_size)
GROUP BY ALL
