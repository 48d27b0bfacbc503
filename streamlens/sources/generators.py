"""Seeded synthetic feeds generated on the executors.

Each field is derived from a 64-bit hash of ``(seed, field, seq)``, so the
rows depend only on the parameters, never on partitioning or cluster size,
and another seed gives other values. ``spark.range`` spreads the row ids
over the cluster; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REGIONS = ["north", "south", "east", "west"]
SENSORS = ["sensor_1", "sensor_2", "sensor_3"]
ROWS_PER_PARTITION = 1_000_000


def _draw(seed: int, field: str, n: int) -> Column:
    """A uniform integer in ``[0, n)`` for each ``seq``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("seq")), F.lit(n))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    return spark.range(0, n, 1, parts).withColumnRenamed("id", "seq")


def generate_sales(spark: SparkSession, n: int, start_ms: int, seed: int = 7,
                   rows_per_second: float = 100.0) -> DataFrame:
    """``n`` sales: uniform region among four, uniform amount 1 to 100 and an
    event time that rises by ``1000 / rows_per_second`` ms per row."""
    regions = F.array(*[F.lit(r) for r in REGIONS])
    step = F.floor(F.col("seq") * F.lit(1000.0 / rows_per_second)).cast("bigint")
    return _ids(spark, n).select(
        "seq",
        F.element_at(regions, (_draw(seed, "region", len(REGIONS)) + 1).cast("int")).alias("region"),
        (_draw(seed, "amount", 100) + 1).cast("int").alias("amount"),
        (F.lit(int(start_ms)) + step).alias("event_time"))


def generate_sensor_readings(spark: SparkSession, n: int, start_s: int, seed: int = 7,
                             rows_per_second: float = 2.0) -> DataFrame:
    """``n`` readings of three sensors: temperature 20 to 30 and humidity 30
    to 60 in hundredths (bounds included), epoch-second timestamps rising
    at ``rows_per_second``."""
    sensors = F.array(*[F.lit(s) for s in SENSORS])
    step = F.floor(F.col("seq") / F.lit(float(rows_per_second))).cast("bigint")
    return _ids(spark, n).select(
        "seq",
        F.element_at(sensors, (_draw(seed, "sensor", len(SENSORS)) + 1).cast("int")).alias("sensor_id"),
        ((_draw(seed, "temperature", 1001) + 2000) / 100.0).alias("temperature"),
        ((_draw(seed, "humidity", 3001) + 3000) / 100.0).alias("humidity"),
        (F.lit(int(start_s)) + step).alias("timestamp"))
