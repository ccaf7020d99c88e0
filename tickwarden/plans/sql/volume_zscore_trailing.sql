WITH buffered AS (
    SELECT *,
           list(trade_volume) OVER (PARTITION BY code ORDER BY seq
                                    ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous
    FROM $usable_ticks
)
SELECT seq, code, list_median(previous) AS median_volume, list_mad(previous) AS mad_volume,
       if(mad_volume = 0, 0, 0.6745 * (trade_volume - median_volume) / mad_volume) AS z, abs(z) >= 5 AS over_limit
FROM buffered
WHERE len(previous) = 50
