SELECT price.alert_id, price.code, price.raw_timestamp, count(backer.alert_id) AS backers,
       last(backer.alert_id ORDER BY backer.raw_timestamp, backer.alert_id) AS volume_alert_id,
       price.raw_timestamp - max(backer.raw_timestamp) AS lead_ms
FROM $timed_alerts price LEFT JOIN $timed_alerts backer
    ON backer.code = price.code AND backer.alert_type = 'volume'
    AND price.raw_timestamp - backer.raw_timestamp BETWEEN 0 AND 60000
WHERE price.alert_type = 'price'
GROUP BY price.alert_id, price.code, price.raw_timestamp
