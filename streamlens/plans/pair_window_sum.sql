-- Sum of values per key and 5 s window of emit time.
WITH t AS (SELECT key, value, (epoch_us(emitted_at) // 1000) AS ms FROM pair_records)
SELECT key, to_timestamp((ms - ms % 5000) / 1000) AS window_start,
       to_timestamp((ms - ms % 5000 + 5000) / 1000) AS window_end, SUM(value)::BIGINT AS total
FROM t GROUP BY key, ms - ms % 5000
