WITH ticks AS (SELECT * FROM $usable_ticks WHERE raw_timestamp IS NOT NULL),
alerts AS (SELECT * FROM $price_rates WHERE abs(rate) >= 1.5)
SELECT alerts.seq, alerts.code, alerts.trade_price, rate, later.seq AS later_seq, later.trade_price AS later_price,
       sign(rate) * (later.trade_price - mean_price) / mean_price * 100 >= 1.5 AS held
FROM alerts LEFT JOIN ticks later
    ON later.code = alerts.code AND later.raw_timestamp - alerts.raw_timestamp BETWEEN 1 AND 300000
QUALIFY row_number() OVER (PARTITION BY alerts.seq ORDER BY later.raw_timestamp DESC, later.seq DESC) = 1
