SELECT partition_no, record_offset, code, trade_price, trade_volume, raw_timestamp
FROM $narrow_records
WHERE is_tick AND raw_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code, trade_price, trade_volume, raw_timestamp ORDER BY record_offset, partition_no
) = 1
