WITH ticks AS $usable_ticks,
deviations AS (SELECT code, if(abs(rate) < 1e-9, 0, abs(rate)) AS deviation FROM $price_rates WHERE rate IS NOT NULL)
SELECT code, count(*) AS judged, count(*) FILTER (deviation >= 1.5) AS current_alerts,
       list(deviation ORDER BY deviation DESC)[(count(*) + 99) // 100] AS suggested_limit,
       max(deviation) AS max_deviation
FROM deviations
GROUP BY code
