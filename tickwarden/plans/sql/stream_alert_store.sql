SELECT code, alert_type, raw_timestamp, trade_price, trade_volume,
       first(rate ORDER BY record_ts, topic, partition_no, record_offset) AS rate,
       first(topic ORDER BY record_ts, topic) AS first_topic,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen, count(*) AS records
FROM $alert_records
WHERE is_tick AND alert_type IS NOT NULL AND raw_timestamp IS NOT NULL AND isfinite(rate)
GROUP BY code, alert_type, raw_timestamp, trade_price, trade_volume
