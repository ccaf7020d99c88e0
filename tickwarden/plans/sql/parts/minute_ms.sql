CAST(floor(raw_timestamp / 60000) AS BIGINT) * 60000
