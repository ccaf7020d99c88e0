SELECT * FROM tick_history
WHERE code IS NOT NULL AND isfinite(trade_price) AND isfinite(trade_volume)
