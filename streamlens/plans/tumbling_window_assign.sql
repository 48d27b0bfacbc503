-- Every sale message with the 5 s window of its read time.
WITH t AS (SELECT topic, "partition", "offset", read_at, (epoch_us(read_at) // 1000) AS ms FROM sale_messages)
SELECT topic, "partition", "offset", read_at,
       to_timestamp((ms - ms % 5000) / 1000) AS window_start,
       to_timestamp((ms - ms % 5000 + 5000) / 1000) AS window_end
FROM t
