SELECT topic, partition_no, record_offset, code, trade_price, trade_volume, alert_type, rate, raw_timestamp,
       CASE WHEN regexp_matches(doc ->> 'timestamp', 'T.*(Z|[+-]\d\d:?\d\d)\z')
            THEN try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ)
            ELSE to_timestamp(time_member) END AS tick_ts
FROM $alert_records
WHERE code IS NOT NULL AND alert_type IN ('price', 'volume') AND isfinite(rate)
