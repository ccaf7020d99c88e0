WITH active AS (SELECT DISTINCT code, $minute_ms AS minute_ms FROM $timed_alerts),
sized AS (SELECT *, count(*) OVER (PARTITION BY code) AS size FROM active)
SELECT a.code AS code_a, b.code AS code_b, a.size AS minutes_a, b.size AS minutes_b, count(*) AS shared_minutes,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.minute_ms = b.minute_ms AND a.code <> b.code
GROUP BY a.code, b.code, a.size, b.size
