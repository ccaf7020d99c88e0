WITH RECURSIVE partners AS (
    SELECT code, first(code_b ORDER BY similarity DESC, code_b) AS partner
    FROM (SELECT DISTINCT code FROM $timed_alerts) LEFT JOIN $shared_minutes ON code_a = code
    GROUP BY code
),
links AS (SELECT code AS one, partner AS other FROM partners UNION SELECT partner, code FROM partners),
reached AS (
    SELECT code, code AS member FROM partners
    UNION
    SELECT code, other FROM reached JOIN links ON one = member WHERE other IS NOT NULL
)
SELECT code, partner, min(member) AS group_code, count(*) AS group_size
FROM partners JOIN reached USING (code)
GROUP BY ALL
