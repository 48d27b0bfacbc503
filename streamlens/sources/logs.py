"""Captured text logs of window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import parse_utc

# The window-stat fields as printed by the keyed latency job. The match is
# unanchored, so prefixes such as ``WINDOW_STATS:7> `` and trailing
# characters are ignored; ``(?d)`` lets ``.`` match a carriage return.
WINDOW_STATS_PATTERN = (r"(?d)window_start=(.*?), window_end=(.*?), records=(\d+), "
                        r"avg_latency_ms=(.*?), p50_ms=(\d+), p95_ms=(\d+), p99_ms=(\d+)")
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text log files as ``log_file, line_no, line`` rows.

    Line numbers count from 1 within each file. Large files are read by several tasks, each
    from its own block; a first pass counts the lines of the blocks before. Only a newline ends
    a line.
    """
    # Ids count up through the lines of a block, as one task reads it from start to end.
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = lines.groupBy("log_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("log_file").orderBy("_block")) - F.col("_n")
    starts = blocks.select("log_file", "_block", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, ["log_file", "_block"]).select("log_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def scan_window_log(lines: DataFrame) -> DataFrame:
    """Typed window-stat fields of every matching line; other lines are
    skipped, as are lines whose times or average do not parse."""
    g = lambda i: F.regexp_extract(F.col("line"), WINDOW_STATS_PATTERN, i)
    staged = lines.filter(F.col("line").rlike(WINDOW_STATS_PATTERN)).select(
        "log_file", "line_no",
        parse_utc(g(1)).alias("window_start"), parse_utc(g(2)).alias("window_end"),
        g(3).try_cast("bigint").alias("records"),
        F.when(g(4).rlike(DECIMAL_TEXT), g(4).try_cast("double")).alias("avg_latency_ms"),
        g(5).try_cast("bigint").alias("p50_ms"), g(6).try_cast("bigint").alias("p95_ms"),
        g(7).try_cast("bigint").alias("p99_ms"))
    return staged.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
                         & F.col("avg_latency_ms").isNotNull() & F.col("records").isNotNull()
                         & F.col("p50_ms").isNotNull() & F.col("p95_ms").isNotNull()
                         & F.col("p99_ms").isNotNull())
