"""Reports over captured window-stat logs (table ``window_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rep
from ..sources import logs
from ..sources.tables import read_table
from .progress import progress_metrics_flatten

LOG_LINES = "window_log_lines"


def scan_window_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed window-stat fields of every matching log line."""
    return logs.scan_window_log(read_table(spark, folder, LOG_LINES))


def window_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file and window start: summed records, unweighted means and
    throughput."""
    return rep.window_rollup(scan_window_log(spark, folder))


def rollup_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows of the roll-up by time."""
    return rep.rollup_head(window_log_report(spark, folder), n)


def report_series(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind the four report charts, as one long table."""
    return rep.report_series(window_log_report(spark, folder))


def run_throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per captured run: windows, records, covered seconds and throughput."""
    return rep.run_summary(window_log_report(spark, folder))


def log_files_report(spark: SparkSession, paths) -> DataFrame:
    """The roll-up over raw log files rather than the stored table."""
    return rep.window_rollup(logs.scan_window_log(logs.read_log_files(spark, paths)))


def run_phase_report(spark: SparkSession, folder: str, limit_ms: float = 1000) -> DataFrame:
    """Each captured run split into catching up with its backlog and steady running."""
    return rep.phase_report(window_log_report(spark, folder), limit_ms)


def steady_rate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Steady processing rates of the system that wrote the window logs and of the one
    that wrote the progress reports. A query's first two batches are start-up and left out."""
    windows = rep.with_phase(window_log_report(spark, folder)).where("phase = 'steady'").select(
        F.lit("window_log").alias("system"), F.col("throughput").alias("rate"), "records")
    batches = progress_metrics_flatten(spark, folder).where(
        "numInputRows > 0 and processedRowsPerSecond is not null and (batchId is null or batchId not in (0, 1))")
    return rep.rate_comparison(windows.unionByName(batches.select(
        F.lit("progress").alias("system"), F.col("processedRowsPerSecond").alias("rate"),
        F.col("numInputRows").alias("records"))))
