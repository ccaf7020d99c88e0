WITH sorted AS (
    SELECT topic, CAST(timezone('UTC', record_ts) AS DATE) AS record_date, alert_type, count(*) AS records,
           list_sort(list(CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) - raw_timestamp)) AS delays
    FROM $alert_records
    WHERE alert_type IS NOT NULL AND raw_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT topic, record_date, alert_type, records, delays[1] AS min_ms, delays[(50 * records + 99) // 100] AS p50_ms,
       delays[(95 * records + 99) // 100] AS p95_ms, delays[(99 * records + 99) // 100] AS p99_ms, delays[-1] AS max_ms
FROM sorted
