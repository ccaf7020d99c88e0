SELECT date_trunc('minute', record_ts) AS minute_start, count(*) AS records,
       count(*) FILTER (record_value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
       coalesce(max(octet_length(record_value)), 0) AS max_bytes, count(DISTINCT record_key) AS record_keys
FROM raw_topic
GROUP BY ALL
