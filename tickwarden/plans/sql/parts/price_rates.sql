-- The rows of "ticks" that have 50 earlier ones, with their deviation from those.
SELECT *, (trade_price - mean_price) / nullif(mean_price, 0) * 100 AS rate
FROM (
    SELECT *, row_number() OVER arrival AS tick_no,
           avg(trade_price) OVER (arrival ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS mean_price
    FROM ticks
    WINDOW arrival AS (PARTITION BY code ORDER BY seq)
)
WHERE tick_no > 50
