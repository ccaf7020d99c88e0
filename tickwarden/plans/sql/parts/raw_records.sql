WITH payloads AS (SELECT *, try(decode(record_value)) AS body FROM raw_topic)
SELECT * REPLACE (time_member AS raw_timestamp) FROM $members
