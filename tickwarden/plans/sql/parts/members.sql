-- The rows of "payloads" with the strictly typed members of their JSON column "body".
SELECT *, coalesce(code IS NOT NULL AND isfinite(trade_price) AND isfinite(trade_volume), false) AS is_tick
FROM (
    SELECT *,
           CASE WHEN json_type(doc, '/code') = 'VARCHAR' THEN doc ->> 'code' END AS code,
           CASE WHEN json_type(doc, '/alert_type') = 'VARCHAR' THEN doc ->> 'alert_type' END AS alert_type,
           CASE WHEN json_type(doc, '/stream_type') = 'VARCHAR' THEN doc ->> 'stream_type' END AS stream_type,
           CASE WHEN json_type(doc, '/market_state') = 'VARCHAR' THEN doc ->> 'market_state' END AS market_state,
           try_cast(CAST(doc -> 'trade_price' AS VARCHAR) AS DOUBLE) AS trade_price,
           try_cast(CAST(doc -> 'trade_volume' AS VARCHAR) AS DOUBLE) AS trade_volume,
           try_cast(CAST(doc -> 'rate' AS VARCHAR) AS DOUBLE) AS rate,
           CASE WHEN json_type(doc, '/raw_timestamp') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'raw_timestamp' AS BIGINT) END AS raw_timestamp,
           CASE WHEN json_type(doc, '/timestamp') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS time_member
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
        FROM payloads
    )
)
