SELECT frame_id, code, trade_price, trade_volume, time_member AS raw_timestamp,
       to_timestamp(floor(time_member / 1000)) AS tick_ts
FROM $classified_frames
WHERE frame_class = 'ticks'
