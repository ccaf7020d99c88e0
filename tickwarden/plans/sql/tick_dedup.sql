SELECT min(seq) AS seq, code, raw_timestamp, trade_price, trade_volume, max(seq) AS last_seq, count(*) AS copies
FROM $usable_ticks
WHERE raw_timestamp IS NOT NULL
GROUP BY ALL
