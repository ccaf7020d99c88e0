WITH points AS (
    SELECT seq, code, ln(trade_price / lag(trade_price) OVER (PARTITION BY code ORDER BY seq)) AS x,
           ln(trade_volume) AS y
    FROM $usable_ticks
    WHERE trade_price > 0 AND trade_volume > 0
    QUALIFY x IS NOT NULL
),
fits AS (
    SELECT code, avg(x) AS mx, avg(y) AS my, var_pop(x) AS xx, var_pop(y) AS yy, covar_pop(x, y) AS xy
    FROM points
    GROUP BY code
    HAVING count(*) >= 50 AND least(xx, yy) >= 1e-18 AND abs(corr(x, y)) <= 0.999
)
SELECT seq, code, x AS log_return, y AS log_volume,
       sqrt((yy * (x - mx) ^ 2 - 2 * xy * (x - mx) * (y - my) + xx * (y - my) ^ 2) / (xx * yy - xy * xy)) AS distance
FROM points JOIN fits USING (code)
WHERE distance >= 5
