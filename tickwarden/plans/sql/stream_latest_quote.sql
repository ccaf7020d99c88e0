SELECT code, trade_price, trade_volume, raw_timestamp, market_state, partition_no, record_offset
FROM $raw_records
WHERE is_tick AND raw_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY raw_timestamp DESC, record_offset DESC, partition_no DESC) = 1
