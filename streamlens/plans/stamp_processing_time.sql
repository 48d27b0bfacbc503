-- Every sale message with its read time in epoch milliseconds.
SELECT topic, "partition", "offset", read_at, (epoch_us(read_at) // 1000) AS processing_time FROM sale_messages
