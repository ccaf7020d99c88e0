WITH spread AS (SELECT code, median(trade_volume) AS centre, mad(trade_volume) AS mad FROM $usable_ticks GROUP BY code)
SELECT seq, code, trade_volume, if(mad = 0, 0, 0.6745 * (trade_volume - centre) / mad) AS z, abs(z) >= 5 AS is_outlier
FROM $usable_ticks JOIN spread USING (code)
