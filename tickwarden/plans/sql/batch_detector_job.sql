WITH ticks AS $usable_ticks
SELECT seq, code, trade_price, trade_volume, alert_type, rate, raw_timestamp, tick_ts, $trade_date AS trade_date
FROM $rule_alerts
