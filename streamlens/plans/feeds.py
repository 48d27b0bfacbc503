"""Synthetic feeds and topic access.

Feeds are sized from the stored topics: the row count and the earliest
record timestamp are two scalars read by one aggregate; the rows themselves
are generated and encoded on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as msg
from ..sources import generators as gen
from ..sources import topics
from ..sources.tables import read_table
from ..streaming.sinks import publish, publishable
from .sales import encode_sale_json


def _size(spark: SparkSession, folder: str, table: str) -> tuple[int, int]:
    row = read_table(spark, folder, table).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("timestamp")).alias("t0")).first()
    return int(row["n"]), int(row["t0"] or 0)


def generate_sales(spark: SparkSession, folder: str, seed: int = 7, rows_per_second: float = 100.0) -> DataFrame:
    """As many seeded sales as the stored sales topic holds, starting at its
    earliest record timestamp."""
    n, t0 = _size(spark, folder, "sale_messages")
    return gen.generate_sales(spark, n, t0 // 1000, seed, rows_per_second)


def generate_sensor_readings(spark: SparkSession, folder: str, seed: int = 7,
                             rows_per_second: float = 2.0) -> DataFrame:
    """As many seeded readings as the stored sensor topic holds."""
    n, t0 = _size(spark, folder, "sensor_messages")
    return gen.generate_sensor_readings(spark, n, t0 // 1_000_000, seed, rows_per_second)


def sales_feed(spark: SparkSession, folder: str, seed: int = 7, rows_per_second: float = 100.0) -> DataFrame:
    """The seeded sales feed as unkeyed JSON messages (``key``, ``value``)."""
    rows = generate_sales(spark, folder, seed, rows_per_second)
    return publishable(msg.encode_json(rows, ("region", "amount", "event_time")))


def sensor_feed(spark: SparkSession, folder: str, seed: int = 7, rows_per_second: float = 2.0) -> DataFrame:
    """The seeded sensor feed as unkeyed JSON messages."""
    rows = generate_sensor_readings(spark, folder, seed, rows_per_second)
    return publishable(msg.encode_json(rows, ("sensor_id", "temperature", "humidity", "timestamp")))


def publish_sales_feed(spark: SparkSession, folder: str, servers: str, topic: str = "sales",
                       seed: int = 7, rows_per_second: float = 100.0) -> None:
    """Generate the sales feed and publish it to Kafka from the executors."""
    publish(sales_feed(spark, folder, seed, rows_per_second), servers, topic)


def publish_sensor_feed(spark: SparkSession, folder: str, servers: str, topic: str = "sensor_topic",
                        seed: int = 7, rows_per_second: float = 2.0) -> None:
    """Generate the sensor feed and publish it to Kafka from the executors."""
    publish(sensor_feed(spark, folder, seed, rows_per_second), servers, topic)


def encoded_sales_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded typed sales as the unkeyed messages a publish would send."""
    return publishable(encode_sale_json(spark, folder))


def stored_topic_log(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored topics together, as one broker log."""
    return read_table(spark, folder, "sale_messages").unionByName(read_table(spark, folder, "sensor_messages"))


def topic_subscribe(spark: SparkSession, folder: str, topic: str = "sales",
                    starting_offsets="earliest", group: str | None = None) -> DataFrame:
    """One topic's records from the stored log, once per offset."""
    return topics.stored_topic(stored_topic_log(spark, folder), topic, starting_offsets, group)


def sensor_feed_roundtrip(spark: SparkSession, folder: str, seed: int = 7, rows_per_second: float = 2.0) -> DataFrame:
    """The seeded sensor feed as message values, with the fields parsed back from them."""
    rows = msg.encode_json(generate_sensor_readings(spark, folder, seed, rows_per_second),
                           ("sensor_id", "temperature", "humidity", "timestamp"))
    return msg.parse_sensor(rows.select("seq", "value"), keep=("seq", "value"))
