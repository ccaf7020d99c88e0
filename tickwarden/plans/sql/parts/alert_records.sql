WITH payloads AS (SELECT *, try(decode(record_value)) AS body FROM alert_topics)
SELECT * FROM $members
