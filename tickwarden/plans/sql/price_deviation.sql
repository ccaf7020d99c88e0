WITH ticks AS $usable_ticks
SELECT seq, code, trade_price, mean_price, if(abs(rate) < 1e-9, 0, rate) AS rate,
       coalesce(abs(rate) >= 1.5, false) AS is_alert
FROM $price_rates
