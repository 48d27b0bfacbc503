"""Mergeable latency summaries, against exact ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from streamlens.operators import summaries
from streamlens.plans import sales

RANK_ERROR = 0.03


def rank_error(values, found, p):
    """How far the share ``p`` is from the shares of sorted ``values`` that ``found`` stands for."""
    low, high = bisect_left(values, found) / len(values), bisect_right(values, found) / len(values)
    return max(low - p, p - high, 0)


def test_merged_summaries_stay_near_the_exact_ranks(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    exact = defaultdict(list)
    for r in sales.clamped_sales(spark, folder).selectExpr("region", "latency", "unix_millis(read_at) div 60000 as minute").collect():
        if r.latency is not None:
            exact["region", r.region, r.minute].append(r.latency)
            exact["all", None, r.minute].append(r.latency)
    path = f"{tmp_path}/summaries"
    found = sales.latency_summary_rollup(spark, folder, path).selectExpr("*", "unix_millis(window_start) div 60000 as minute").collect()
    assert {(r.scope, r.region, r.minute) for r in found} == exact.keys() and len(found) == len(exact)
    for r in found:
        values = sorted(exact[r.scope, r.region, r.minute])
        assert r.records == len(values) and abs(r.avg_latency_ms - sum(values) / len(values)) < 1e-6
        for p in (50, 95, 99):
            assert rank_error(values, r[f"p{p}_ms"], p / 100) <= RANK_ERROR

    # Another report, from the stored summaries alone.
    hours = summaries.merged_summaries(summaries.merged_summaries(spark.read.parquet(path)), length_s=3600)
    assert sum(r.records for r in hours.collect()) == sum(r.records for r in found if r.scope == "all")


def test_summaries_of_no_records_and_null_latencies(spark):
    rows = spark.createDataFrame([("a", None)], "region string, latency long").selectExpr("*", "current_timestamp() as read_at")
    assert summaries.summary_percentiles(summaries.merged_summaries(summaries.latency_summaries(rows))).count() == 0
