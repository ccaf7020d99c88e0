WITH bars AS $hour_bars,
moves AS (
    SELECT later.code, later.hour_no, ln(later.close_price / earlier.close_price) AS change
    FROM bars later JOIN bars earlier ON earlier.code = later.code AND earlier.hour_no = later.hour_no - 1
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared_hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM moves a JOIN moves b ON a.hour_no = b.hour_no AND a.code < b.code
GROUP BY a.code, b.code
HAVING count(*) >= 12
