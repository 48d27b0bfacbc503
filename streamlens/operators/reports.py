"""Roll-ups of window-stat logs and the series behind the report charts.

The roll-up merges the per-key lines of a window by plain, unweighted means:
a mean of percentiles is not a percentile and a mean of averages ignores the
group sizes. That is what the report has always shown; for true global
figures run the exact window latency job with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_ms
from .percentiles import lower_rank_percentiles


def window_rollup(stats: DataFrame, length_s: int = 5) -> DataFrame:
    """Per log file and window start: summed records, unweighted means of
    the average and percentiles, and throughput. Nothing is de-duplicated."""
    agg = stats.groupBy("log_file", "window_start").agg(
        F.sum("records").alias("records"),
        F.avg("avg_latency_ms").alias("avg_latency"),
        F.avg("p50_ms").alias("p50"),
        F.avg("p95_ms").alias("p95"),
        F.avg("p99_ms").alias("p99"))
    return agg.withColumn("throughput", F.col("records") / F.lit(float(length_s)))


def rollup_head(rollup: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` roll-up rows by window start, then log file."""
    return rollup.orderBy(F.col("window_start").asc(), F.col("log_file").asc()).limit(n)


def report_series(rollup: DataFrame) -> DataFrame:
    """The four charts as one long table of ``(chart, series, log_file,
    window_start, x, y)``: percentiles, throughput and average latency over
    time (x in epoch seconds), and throughput against average latency."""
    x_time = (epoch_ms(F.col("window_start")) / F.lit(1000.0))
    point = lambda chart, series, x, y: F.struct(F.lit(chart).alias("chart"), F.lit(series).alias("series"),
                                                 x.cast("double").alias("x"), y.cast("double").alias("y"))
    points = F.array(
        point("latency_percentiles", "p50", x_time, F.col("p50")),
        point("latency_percentiles", "p95", x_time, F.col("p95")),
        point("latency_percentiles", "p99", x_time, F.col("p99")),
        point("throughput", "throughput", x_time, F.col("throughput")),
        point("avg_latency", "avg_latency", x_time, F.col("avg_latency")),
        point("throughput_vs_latency", "scatter", F.col("throughput"), F.col("avg_latency")))
    exploded = rollup.select("log_file", "window_start", F.inline(points))
    return exploded.select("chart", "series", "log_file", "window_start", "x", "y")


def run_summary(rollup: DataFrame, length_s: int = 5) -> DataFrame:
    """Per log file: windows, records, covered seconds, mean and peak
    throughput and the plain mean of the windows' average latency."""
    span = ((epoch_ms(F.max("window_start")) - epoch_ms(F.min("window_start"))) / 1000).cast("bigint") + length_s
    agg = rollup.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("records").alias("records"),
        span.alias("span_s"), F.max("throughput").alias("peak_throughput"),
        F.avg("avg_latency").alias("mean_avg_latency"))
    return agg.select("log_file", "windows", "records", "span_s",
                      (F.col("records") / F.col("span_s")).alias("mean_throughput"),
                      "peak_throughput", "mean_avg_latency")


def with_phase(rollup: DataFrame, limit_ms: float = 1000) -> DataFrame:
    """The roll-up with each window's ``phase``: a run is ``catching_up`` until its first
    window with an average latency of ``limit_ms`` or less, and ``steady`` from there on."""
    settled = F.min(F.when(F.col("avg_latency") <= limit_ms, F.col("window_start"))).over(Window.partitionBy("log_file"))
    return rollup.withColumn("phase", F.when(F.col("window_start") >= settled, "steady").otherwise("catching_up"))


def phase_report(rollup: DataFrame, limit_ms: float = 1000, length_s: int = 5) -> DataFrame:
    """Per run and phase: its time, windows and records, and plain means over its windows."""
    return with_phase(rollup, limit_ms).groupBy("log_file", "phase").agg(
        F.min("window_start").alias("phase_start"),
        F.timestamp_add("SECOND", F.lit(length_s), F.max("window_start")).alias("phase_end"),
        F.count(F.lit(1)).alias("windows"), F.sum("records").alias("records"),
        F.avg("throughput").alias("mean_throughput"), F.max("throughput").alias("peak_throughput"),
        *(F.avg(name).alias(name) for name in ("avg_latency", "p50", "p95", "p99")))


def rate_comparison(samples: DataFrame) -> DataFrame:
    """Per ``system``: samples, records, and the mean, lower median and extremes of ``rate``."""
    figures = samples.groupBy("system").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("records").alias("records"), F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    median = lower_rank_percentiles(samples, ["system"], "rate", (50,), ["median_rate"], "_n", None)
    return figures.join(median, "system").select(
        "system", "samples", "records", "mean_rate", "median_rate", "min_rate", "max_rate")
