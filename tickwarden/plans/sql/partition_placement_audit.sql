SELECT record.partition_no,
       CASE WHEN record.code IS NULL THEN 'unreadable'
            WHEN markets.code IS NULL THEN 'unlisted'
            WHEN markets.partition_no <> record.partition_no THEN 'misplaced'
            WHEN record_key IS DISTINCT FROM encode(record.code) THEN 'wrong_key'
            ELSE 'ok' END AS finding,
       count(*) AS records, count(DISTINCT record.code) AS codes, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, count(*) / (SELECT count(*) FROM narrow_topic) AS share
FROM $narrow_records record LEFT JOIN markets ON markets.code = record.code
GROUP BY 1, 2
