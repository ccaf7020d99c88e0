WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, topic ORDER BY report_id) AS delivered,
           count(*) OVER (PARTITION BY run_id, topic) AS total
    FROM (SELECT DISTINCT * FROM delivery_reports WHERE error_text IS NULL)
)
SELECT run_id, topic, (delivered + 999) // 1000 AS block_no, delivered, delivered % 1000 = 0 AS complete,
       report_id, code, reported_at
FROM numbered
WHERE complete OR delivered = total
