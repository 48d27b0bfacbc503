"""Batch jobs over the stored ``sales`` topic (table ``sale_messages``).

Each job reads the whole table; Catalyst prunes the scan to the columns the
job uses. Payloads are parsed with JVM-side expressions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, Tuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import window_line
from ..functions.timecols import epoch_ms
from ..operators import latency as lat
from ..operators import messages as msg
from ..operators import summaries
from ..operators import windows as win
from ..session import fresh_dir
from ..sources.tables import read_table

SALES = "sale_messages"
COORDS = ("topic", "partition", "offset")


def sale_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales topic."""
    return read_table(spark, folder, SALES)


def decode_messages(spark: SparkSession, folder: str, table: str = SALES) -> DataFrame:
    """Message bytes as UTF-8 text beside topic, partition, offset and timestamp."""
    return msg.decode_messages(read_table(spark, folder, table))


def parse_sale_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale message parsed against the declared sale schema."""
    return msg.parse_typed(sale_messages(spark, folder))


def _lenient(spark: SparkSession, folder: str, keep=(*COORDS, "read_at")) -> DataFrame:
    return msg.lenient_with_errors(sale_messages(spark, folder), keep=keep)


def parse_sale_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Sale messages accepted by the lenient parser, with coerced fields."""
    return msg.accepted(_lenient(spark, folder, COORDS), COORDS)


def quarantine_malformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale messages the lenient parser rejects, with payload and reason."""
    return msg.rejected(_lenient(spark, folder, COORDS), COORDS)


def quarantine_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected payloads per reason and partition, with the offset range seen.

    The reason is the error text up to its first colon, so values quoted in
    the message do not split the groups.
    """
    bad = quarantine_malformed_sales(spark, folder)
    reason = F.regexp_extract(F.col("error"), r"^[^:]*", 0)
    return bad.groupBy("topic", "partition", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def large_sale_filter(spark: SparkSession, folder: str, threshold: int = 150) -> DataFrame:
    """Typed sales with amount strictly above ``threshold``."""
    return msg.filter_amount(parse_sale_typed(spark, folder), threshold)


def stamp_processing_time(spark: SparkSession, folder: str, clock: str = "read_at") -> DataFrame:
    """Each message with its clock as epoch milliseconds."""
    df = sale_messages(spark, folder).select(*COORDS, clock)
    return lat.stamp_processing_time(df, clock)


def latency_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales: read time minus event time, signed."""
    df = msg.parse_typed(sale_messages(spark, folder), keep=(*COORDS, "read_at"))
    df = lat.signed_latency(lat.stamp_processing_time(df, "read_at"))
    return df.select(*COORDS, "event_time", "processing_time", "latency_ms")


def latency_broker(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales: broker record timestamp minus event time, signed."""
    df = msg.parse_typed(sale_messages(spark, folder), keep=(*COORDS, "timestamp"))
    return lat.broker_latency(df).select(*COORDS, "event_time", "processing_time", "latency_ms")


def clamped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lenient sales with ``read_at`` and clamped latency."""
    rows = msg.accepted(_lenient(spark, folder), (*COORDS, "read_at"))
    return lat.clamped_latency(lat.stamp_processing_time(rows, "read_at"))


def latency_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lenient sales with latency against the read time, floored at 0."""
    return clamped_sales(spark, folder).select(*COORDS, "region", "amount", "event_time", "latency")


def tumbling_window_assign(spark: SparkSession, folder: str, length_s: int = 5,
                           table: str = SALES) -> DataFrame:
    """Every message with the window of its read time."""
    df = read_table(spark, folder, table).select(*COORDS, "read_at")
    return win.assign_window(df, "read_at", length_s)


def window_latency_exact(spark: SparkSession, folder: str, keys=("region",), length_s: int = 5,
                         percentiles=(50, 95, 99)) -> DataFrame:
    """Per region and read-time window: count, mean, exact p50/p95/p99 of
    clamped latency."""
    return win.exact_latency(clamped_sales(spark, folder), keys, "read_at", "latency",
                             length_s, percentiles)


def global_window_latency_exact(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """The same figures over all regions together, plus throughput."""
    stats = win.exact_latency(clamped_sales(spark, folder), (), "read_at", "latency", length_s)
    return win.throughput(stats, length_s)


def latency_summary_rollup(spark: SparkSession, folder: str, summary_path: str | None = None) -> DataFrame:
    """Latency per minute, for each region and for all together (``scope`` is then ``all``).

    The sales are read once, to store a small summary per region and 5 s window under
    ``summary_path``; both reports are merged from these, as later ones can be.
    """
    path = summary_path or f"{fresh_dir(spark, 'latency-summaries')}/summaries"
    summaries.latency_summaries(clamped_sales(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    regions = summaries.summary_percentiles(summaries.merged_summaries(stored, ("region",)))
    everything = summaries.summary_percentiles(summaries.merged_summaries(stored))
    return (regions.select(F.lit("region").alias("scope"), "*")
            .unionByName(everything.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region"), "*")))


def region_window_latency_approx(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Per region and window: approximate percentiles of signed latency."""
    df = msg.parse_typed(sale_messages(spark, folder), keep=("read_at",))
    df = lat.signed_latency(lat.stamp_processing_time(df, "read_at"))
    return win.approx_latency(df, ("region",), "read_at", "latency_ms", length_s)


def window_throughput(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Records per second of each region window."""
    stats = window_latency_exact(spark, folder, length_s=length_s)
    return win.throughput(stats, length_s).select("region", "window_start", "records", "throughput_rps")


def window_keyed_sum(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Sum of accepted sale amounts per region and read-time window."""
    rows = msg.accepted(_lenient(spark, folder), ("read_at",))
    return win.keyed_sum(rows, ("region",), "read_at", "amount", length_s)


def event_time_window_counts(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Accepted sales per region in windows of their event time, late or not."""
    rows = msg.accepted(_lenient(spark, folder), ())
    return win.window_counts(rows, ("region",), "event_time", length_s, clock_is_ms=True)


def window_lines(stats: DataFrame, length_s: int = 5) -> DataFrame:
    """Add the text line of each window of ``exact_latency(..., keep_sum=True)``."""
    start = epoch_ms(F.col("window_start"))
    line = window_line(start, start + F.lit(length_s * 1000), F.col("records"), F.col("latency_sum"),
                       F.col("p50_ms"), F.col("p95_ms"), F.col("p99_ms"))
    return stats.withColumn("line", line)


def format_window_line(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Each region window rendered as its ``name=value`` text line."""
    stats = win.exact_latency(clamped_sales(spark, folder), ("region",), "read_at", "latency",
                              length_s, keep_sum=True)
    return window_lines(stats, length_s).select("region", "window_start", "line")


def encode_sale_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales re-serialised as JSON message values."""
    rows = parse_sale_typed(spark, folder).select("region", "amount", "event_time")
    return msg.encode_json(rows)


def region_totals(rows: DataFrame, threshold: int = 150) -> DataFrame:
    """Total amount and count of sales above ``threshold`` per region."""
    big = msg.filter_amount(rows, threshold)
    return big.groupBy("region").agg(F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
                                     F.count(F.lit(1)).alias("region_occurrence_count"))


def running_region_totals_batch(spark: SparkSession, folder: str, threshold: int = 150) -> DataFrame:
    """Region totals over the whole stored topic, as one batch."""
    rows = msg.parse_typed(sale_messages(spark, folder).filter(F.col("topic") == "sales"))
    return region_totals(rows, threshold)


def record_latency(messages: DataFrame) -> DataFrame:
    """Per record: typed fields, broker timestamp in ms and signed latency.
    Stateless, so it runs under micro-batch and continuous triggers alike."""
    rows = msg.parse_typed(messages, keep=("timestamp",))
    rows = lat.broker_latency(rows)
    return rows.select("order_id", "amount", "region", "event_time", "processing_time", "latency_ms")


def record_latency_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Record latency over every stored message of topic ``sales``."""
    return record_latency(sale_messages(spark, folder).filter(F.col("topic") == "sales"))


SLOWEST_SCHEMA = ("region string, window_start timestamp, records long, rank int, "
                  "offset long, latency long")


def slowest_records(top: int = 3):
    """A window function for ``window_apply``: the ``top`` slowest records
    of each region window, with the window's record count.

    It keeps only ``top`` rows between batches, so memory stays bounded
    however large the window is.
    """
    def fn(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        region, start_ms = key[0], int(key[1])
        best = pd.DataFrame({"offset": pd.Series(dtype="int64"), "latency": pd.Series(dtype="int64")})
        records = 0
        for batch in batches:
            records += len(batch)
            best = pd.concat([best, batch[["offset", "latency"]]]).nlargest(top, ["latency", "offset"])
        best = best.sort_values(["latency", "offset"], ascending=False).reset_index(drop=True)
        yield pd.DataFrame({
            "region": [region] * len(best),
            "window_start": pd.to_datetime([start_ms] * len(best), unit="ms", utc=True),
            "records": [records] * len(best),
            "rank": list(range(1, len(best) + 1)),
            "offset": best["offset"].astype("int64"),
            "latency": best["latency"].astype("int64"),
        })
    return fn


def window_apply_custom(spark: SparkSession, folder: str, top: int = 3, length_s: int = 5) -> DataFrame:
    """Run a user function on every region window; here the slowest records."""
    rows = clamped_sales(spark, folder).select("region", "read_at", "offset", "latency")
    return win.window_apply(rows, slowest_records(top), SLOWEST_SCHEMA, ("region",), "read_at", length_s)
