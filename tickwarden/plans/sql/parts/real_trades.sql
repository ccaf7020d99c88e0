SELECT * FROM $usable_ticks
WHERE raw_timestamp IS NOT NULL AND trade_price > 0 AND trade_volume > 0
