SELECT code, alert_type, raw_timestamp, trade_price, trade_volume,
       count(*) FILTER (topic = 'kafka_anomaly') AS kafka_copies,
       count(*) FILTER (topic = 'spark_anomaly') AS spark_copies,
       first(rate ORDER BY record_ts, partition_no, record_offset) FILTER (topic = 'kafka_anomaly') AS kafka_rate,
       first(rate ORDER BY record_ts, partition_no, record_offset) FILTER (topic = 'spark_anomaly') AS spark_rate,
       CASE WHEN spark_copies = 0 THEN 'only_kafka'
            WHEN kafka_copies = 0 THEN 'only_spark'
            WHEN abs(kafka_rate - spark_rate) <= 1e-9 * greatest(abs(kafka_rate), abs(spark_rate)) THEN 'match'
            ELSE 'rate_differs' END AS status
FROM $alert_records
WHERE topic IN ('kafka_anomaly', 'spark_anomaly')
  AND is_tick AND alert_type IS NOT NULL AND raw_timestamp IS NOT NULL AND isfinite(rate)
GROUP BY code, alert_type, raw_timestamp, trade_price, trade_volume
