SELECT *, 'history' AS origin FROM tick_history
UNION ALL
SELECT NULL, *, to_timestamp(floor(raw_timestamp / 1000)), 'landed'
FROM (
    SELECT code, trade_price, trade_volume, raw_timestamp FROM $landed_messages WHERE is_tick
    EXCEPT
    SELECT code, trade_price, trade_volume, raw_timestamp FROM tick_history
)
