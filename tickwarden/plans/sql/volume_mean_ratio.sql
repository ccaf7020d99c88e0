SELECT seq, code, trade_volume, favg(trade_volume) OVER previous AS mean_volume,
       trade_volume / nullif(mean_volume, 0) AS ratio, trade_volume >= 10 * mean_volume AS is_candidate
FROM $usable_ticks
WINDOW previous AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER previous = 50
