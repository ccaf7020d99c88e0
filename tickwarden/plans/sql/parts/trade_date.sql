CAST(epoch_ms(raw_timestamp) AS DATE)
