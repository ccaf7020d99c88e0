SELECT partition_no, record_offset, record_ts, code, trade_price, trade_volume, raw_timestamp,
       to_timestamp(time_member) AS tick_ts
FROM $narrow_records
WHERE is_tick
