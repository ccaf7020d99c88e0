WITH ticks AS (
    SELECT code, raw_timestamp, trade_price, trade_volume, true AS is_raw FROM $raw_records WHERE is_tick
    UNION ALL
    SELECT code, raw_timestamp, trade_price, trade_volume, false FROM $narrow_records WHERE is_tick
)
SELECT code, raw_timestamp, trade_price, trade_volume, count(*) FILTER (is_raw) AS raw_copies,
       count(*) FILTER (NOT is_raw) AS narrow_copies,
       CASE WHEN raw_copies = 0 THEN 'missing_raw' WHEN narrow_copies = 0 THEN 'missing_narrow'
            ELSE 'repeated' END AS status
FROM ticks
WHERE raw_timestamp * 1000 >= (SELECT epoch_us(min(record_ts)) FROM raw_topic)
  AND raw_timestamp * 1000 >= (SELECT epoch_us(min(record_ts)) FROM narrow_topic)
GROUP BY code, raw_timestamp, trade_price, trade_volume
HAVING raw_copies <> 1 OR narrow_copies <> 1
