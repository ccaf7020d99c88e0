WITH bars AS $hour_bars,
points AS (
    SELECT later.code, ln(earlier.volume) AS x, ln(later.volume) AS y
    FROM bars later JOIN bars earlier ON earlier.code = later.code AND earlier.hour_no = later.hour_no - 1
),
fits AS (
    SELECT code, count(*) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY code
    HAVING count(*) >= 10 AND var_pop(x) > 1e-9
),
latest AS (SELECT code, ln(arg_max(volume, hour_no)) AS latest_x FROM bars GROUP BY code)
SELECT code, pairs, slope, intercept, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse,
       exp(intercept + slope * latest_x) AS next_volume
FROM fits JOIN points USING (code) JOIN latest USING (code)
GROUP BY ALL
