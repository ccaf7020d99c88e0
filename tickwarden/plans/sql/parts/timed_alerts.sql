SELECT DISTINCT * FROM alert_history WHERE code IS NOT NULL AND raw_timestamp IS NOT NULL
