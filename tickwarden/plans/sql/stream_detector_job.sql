WITH ticks AS MATERIALIZED (
    SELECT partition_no, record_offset, code, trade_price, trade_volume, raw_timestamp,
           to_timestamp(time_member) AS tick_ts, row_number() OVER (ORDER BY record_offset, partition_no) AS seq
    FROM $narrow_records
    WHERE is_tick
)
SELECT partition_no, record_offset, code, trade_price, trade_volume, alert_type, rate, raw_timestamp, tick_ts
FROM $rule_alerts
