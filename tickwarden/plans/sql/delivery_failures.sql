WITH answers AS (SELECT DISTINCT *, date_trunc('hour', reported_at) AS hour_start FROM delivery_reports),
tallied AS (SELECT *, count(error_text) OVER (PARTITION BY topic, hour_start, error_text) AS same_error FROM answers)
SELECT topic, hour_start, count(*) AS reports, count(error_text) AS failed, failed / reports AS failure_share,
       count(DISTINCT code) FILTER (error_text IS NOT NULL) AS failed_codes,
       first(error_text ORDER BY same_error DESC, error_text) AS top_error
FROM tallied
GROUP BY topic, hour_start
