"""Latency summaries that merge: a sketch per key and window instead of the records.

Each summary holds its records, their latency sum and a KLL sketch. Summaries of short windows
or single keys merge into those of longer windows or all keys, so that a new report needs no
second read of the records. With the default size, the rank of a percentile is off by under
2 % of the records in nearly all cases, however many summaries were merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .percentiles import exact_sum
from .windows import assign_window

SKETCH_SIZE = 200


def latency_summaries(df: DataFrame, keys: Sequence[str] = ("region",), clock: str = "read_at",
                      latency: str = "latency", length_s: int = 5, size: int = SKETCH_SIZE) -> DataFrame:
    """Per key and window: ``records``, ``latency_sum`` and ``sketch`` of the non-null latencies."""
    rows = assign_window(df.select(*keys, clock, latency).where(F.col(latency).isNotNull()), clock, length_s)
    return rows.groupBy(*keys, "window_start", "window_end").agg(
        F.count("*").alias("records"), exact_sum(F.col(latency), F.lit(1)).alias("latency_sum"),
        F.kll_sketch_agg_bigint(F.col(latency).cast("bigint"), size).alias("sketch"))


def merged_summaries(summaries: DataFrame, keys: Sequence[str] = (), length_s: int = 60) -> DataFrame:
    """Summaries of windows of ``length_s`` seconds, which the given ones must divide evenly, and
    of fewer ``keys``. The result can be merged again."""
    rows = assign_window(summaries.drop("window_end").withColumnRenamed("window_start", "_start"), "_start", length_s)
    return rows.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("records").alias("records"), F.try_sum("latency_sum").cast("decimal(38,0)").alias("latency_sum"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"))


def summary_percentiles(summaries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """The summaries with their mean and percentiles in place of sum and sketch."""
    kept = [c for c in summaries.columns if c not in ("latency_sum", "sketch")]
    return summaries.select(
        *kept, (F.col("latency_sum").cast("double") / F.col("records")).alias("avg_latency_ms"),
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_ms") for p in percentiles))
