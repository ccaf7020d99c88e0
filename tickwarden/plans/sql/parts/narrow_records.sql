WITH payloads AS (SELECT *, try(decode(record_value)) AS body FROM narrow_topic)
SELECT * FROM $members
