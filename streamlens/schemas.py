"""Declared schemas of the records the jobs read and write."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

# A message as a Kafka consumer sees it, plus the consumer clock ``read_at``.
MESSAGE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("read_at", TimestampType()),
])

# The columns a Kafka source yields for one record.
KAFKA_RECORD = StructType([f for f in MESSAGE.fields if f.name != "read_at"])

# A sale as declared by the consumers; ``order_id`` is optional in payloads.
SALE = StructType([
    StructField("order_id", IntegerType()),
    StructField("amount", IntegerType()),
    StructField("region", StringType()),
    StructField("event_time", LongType()),
])

# A sensor reading; ``timestamp`` is epoch seconds.
SENSOR_READING = StructType([
    StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("timestamp", LongType()),
])

PAIR = StructType([
    StructField("key", IntegerType()),
    StructField("value", IntegerType()),
    StructField("emitted_at", TimestampType()),
])

LOG_LINE = StructType([
    StructField("log_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

# The flattened progress record appended to metrics files.
PROGRESS_RECORD = StructType([
    StructField("timestamp", StringType()),
    StructField("batchId", LongType()),
    StructField("numInputRows", LongType()),
    StructField("inputRowsPerSecond", DoubleType()),
    StructField("processedRowsPerSecond", DoubleType()),
    StructField("batchDurationMs", LongType()),
    StructField("schedulerDelayMs", LongType()),
    StructField("processingDelayMs", LongType()),
    StructField("totalDurationMs", LongType()),
])

# A record with its latency against the broker timestamp.
RECORD_LATENCY = StructType([
    StructField("order_id", IntegerType()),
    StructField("amount", IntegerType()),
    StructField("region", StringType()),
    StructField("event_time", LongType()),
    StructField("processing_time", LongType()),
    StructField("latency_ms", LongType()),
])
