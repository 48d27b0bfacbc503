"""Values at the ends of what the parsers, means and windows have to take."""

import pytest
from pyspark.sql import functions as F
from streamlens.functions.numbers import text_to_double, text_to_long
from streamlens.operators.reports import window_rollup
from streamlens.streaming.sinks import await_progress


def test_long_numbers_do_not_exhaust_the_matcher(spark):
    texts = ["7" * 50_000, "1_" * 30_000 + "1", "1__2", "_1", "1_", "1_000.5e1_0", "12"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        text_to_double(F.col("t")).alias("d"), text_to_long(F.col("t")).alias("n")).collect()
    assert [r.d for r in rows] == [float("inf"), float("inf"), None, None, None, 1000.5e10, 12.0]
    assert [r.n for r in rows] == [None] * 6 + [12]


def test_rollup_keeps_tiny_and_huge_averages(spark):
    rows = [("f", 1, v, 1, 1, 1) for v in (1.234e-9, 1e40)] + [("g", 1, 1.234e-9, 1, 1, 1)]
    stats = spark.createDataFrame(rows, "log_file string, records long, avg_latency_ms double, p50_ms long, p95_ms long, p99_ms long")
    got = {r.log_file: r.avg_latency for r in window_rollup(stats.withColumn("window_start", F.lit(0))).collect()}
    assert got == {"f": 5e39, "g": 1.234e-9}


def test_progress_of_more_batches_than_spark_keeps(spark, tmp_path):
    spark.range(130).repartition(130).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    query = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "state")).start()
    assert sum(p["numInputRows"] for p in await_progress(query, stop_when_idle=True)) == 130
