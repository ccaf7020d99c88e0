WITH ticks AS $usable_ticks,
alerts AS (
    SELECT *, if(rate > 0, 'up', 'down') AS direction,
           tick_no - row_number() OVER (PARTITION BY code, rate > 0 ORDER BY seq) AS run
    FROM $price_rates
    WHERE abs(rate) >= 1.5
)
SELECT code, min(seq) AS first_seq, max(seq) AS last_seq, direction, count(*) AS alerts,
       arg_max(rate, abs(rate)) AS peak_rate, arg_min(trade_price, seq) AS first_price,
       arg_max(trade_price, seq) AS last_price
FROM alerts
GROUP BY code, direction, run
