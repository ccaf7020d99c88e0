WITH objects AS (SELECT record_ts, doc FROM $raw_records WHERE doc IS NOT NULL),
named AS (SELECT *, unnest(json_keys(doc)) AS field_name FROM objects)
SELECT field_name,
       CASE json_type(doc, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM named
GROUP BY 1, 2
