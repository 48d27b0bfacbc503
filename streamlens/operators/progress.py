"""Stored streaming progress reports: flattening and per-run summaries.

Three line shapes are accepted: full progress reports as Spark writes them
(``runId``, ``batchDuration``, ``durationMs{...}``), nine-field records
(time, batch id, rows, two rates and four durations) and four-field records
of a continuous run (no batch id). The four durations of a full report are
derived from Spark's own fields: ``batchDurationMs`` is ``batchDuration``,
``processingDelayMs`` is ``durationMs.addBatch``, ``totalDurationMs`` is
``durationMs.triggerExecution`` and ``schedulerDelayMs`` their difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv
from .once import evaluate_once
from .percentiles import lower_rank_percentiles

NINE_FIELDS = ["timestamp", "batchId", "numInputRows", "inputRowsPerSecond", "processedRowsPerSecond",
               "batchDurationMs", "schedulerDelayMs", "processingDelayMs", "totalDurationMs"]


def _get(v, path: str, typ: str):
    return F.try_variant_get(v, path, typ)


def flatten_progress(lines: DataFrame) -> DataFrame:
    """One row per distinct batch report.

    Lines that are not exactly one JSON object give no row. Full reports
    repeated anywhere are kept once per (runId, batchId), choosing the first
    occurrence by file and line; other lines once per (file, exact text).
    """
    with jv.last_duplicate_wins(lines.sparkSession):
        staged = evaluate_once(lines.select("log_file", "line_no", "line",
                                            jv.single_json_object(F.col("line")).alias("_v")))
    v = F.col("_v")
    run_id = _get(v, "$.runId", "string")
    full = run_id.isNotNull() & jv.field(v, "durationMs").isNotNull()
    add = _get(v, "$.durationMs.addBatch", "bigint")
    trig = _get(v, "$.durationMs.triggerExecution", "bigint")
    flat = staged.filter(v.isNotNull()).select(
        "log_file", "line_no", "line", full.alias("_full"),
        F.when(full, run_id).alias("run_id"),
        _get(v, "$.timestamp", "string").alias("timestamp"),
        _get(v, "$.batchId", "bigint").alias("batchId"),
        _get(v, "$.numInputRows", "bigint").alias("numInputRows"),
        _get(v, "$.inputRowsPerSecond", "double").alias("inputRowsPerSecond"),
        _get(v, "$.processedRowsPerSecond", "double").alias("processedRowsPerSecond"),
        F.when(full, _get(v, "$.batchDuration", "bigint"))
         .otherwise(_get(v, "$.batchDurationMs", "bigint")).alias("batchDurationMs"),
        F.when(full, F.try_subtract(trig, add))
         .otherwise(_get(v, "$.schedulerDelayMs", "bigint")).alias("schedulerDelayMs"),
        F.when(full, add).otherwise(_get(v, "$.processingDelayMs", "bigint")).alias("processingDelayMs"),
        F.when(full, trig).otherwise(_get(v, "$.totalDurationMs", "bigint")).alias("totalDurationMs"))
    # Full reports: key (runId, batchId); other lines: key (file, text).
    key_a = F.when(F.col("_full"), F.col("run_id")).otherwise(F.col("log_file"))
    key_b = F.when(F.col("_full"), F.col("batchId").cast("string")).otherwise(F.col("line"))
    keyed = flat.select("*", F.col("_full").alias("_kf"), key_a.alias("_ka"), key_b.alias("_kb"))
    first = Window.partitionBy("_kf", "_ka", "_kb").orderBy("log_file", "line_no")
    kept = keyed.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1)
    return kept.select("log_file", "run_id", *NINE_FIELDS)


def rate_summary(flat: DataFrame) -> DataFrame:
    """Per log file and run: batches with rows, total and mean batch rows,
    mean input and processed rates, lower median and peak processed rate."""
    rows = flat.filter(F.col("numInputRows") > 0)
    keys = ["log_file", "run_id"]
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("numInputRows").alias("total_rows"),
        F.avg("inputRowsPerSecond").alias("mean_input_rate"),
        F.avg("processedRowsPerSecond").alias("mean_processed_rate"),
        F.max("processedRowsPerSecond").alias("max_processed_rate"))
    median = lower_rank_percentiles(rows, keys, "processedRowsPerSecond", (50,),
                                    ["median_processed_rate"], count_name="_n", sum_name=None)
    joined = base.join(median, on=[base[k].eqNullSafe(median[k]) for k in keys], how="left")
    return joined.select(*[base[k] for k in keys], "batches", "total_rows",
                         (F.col("total_rows") / F.col("batches")).alias("mean_batch_rows"),
                         "mean_input_rate", "mean_processed_rate", "median_processed_rate",
                         "max_processed_rate")
