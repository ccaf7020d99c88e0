SELECT code, count(*) AS ticks, avg(trade_price) AS mean_price, min(trade_price) AS min_price,
       max(trade_price) AS max_price, avg(trade_volume) AS mean_volume, median(trade_volume) AS median_volume,
       mad(trade_volume) AS mad_volume
FROM $usable_ticks
GROUP BY code
