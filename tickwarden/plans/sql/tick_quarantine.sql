SELECT partition_no, record_offset, record_ts,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'no_value'
            WHEN doc IS NULL THEN 'malformed'
            WHEN code IS NULL THEN 'bad_code'
            WHEN isfinite(trade_price) IS NOT TRUE THEN 'bad_price'
            ELSE 'bad_volume' END AS reason,
       record_value
FROM $narrow_records
WHERE NOT is_tick
