"""Delivery, phase and rate reports against brute-force Python, and streams that restart."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from streamlens import schemas
from streamlens.operators import delivery as ops
from streamlens.plans import delivery, feeds, logs, progress, sales, streams
from streamlens.session import fresh_dir
from streamlens.streaming import replay
from tests import models


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def small(data_root):
    """One folder for the streaming jobs, which take longer."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def partitions(folder):
    """Rows of both topics by topic and partition."""
    found = collections.defaultdict(list)
    for row in models.rows(folder, "sale_messages") + models.rows(folder, "sensor_messages"):
        found[row["topic"], row["partition"]].append(row)
    return found


def first_readings(rows):
    found = {}
    for row in sorted(rows, key=lambda r: r["read_at"]):
        found.setdefault(row["offset"], row)
    return found


def test_delivery_audit_matches_python(spark, folder, partitions):
    expected = set()
    for name, rows in partitions.items():
        records = first_readings(rows)
        readings = {(r["offset"], r["read_at"]) for r in rows}
        contents = {(r["key"], r["value"], r["timestamp"]) for r in records.values()}
        low, high = min(records), max(records)
        expected.add((*name, len(rows), len(records), low, high, high - low + 1 - len(records),
                      len(readings) - len(records), len(rows) - len(readings), len(records) - len(contents)))
    assert set(map(tuple, delivery.topic_delivery_audit(spark, folder).collect())) == expected


def test_backlog_matches_python(spark, folder, partitions):
    expected = {}
    for name, rows in partitions.items():
        records = first_readings(rows).values()
        made = collections.Counter(models.epoch_ms(r["timestamp"]) // 5000 for r in records)
        read = collections.Counter(models.epoch_ms(r["read_at"]) // 5000 for r in records)
        backlog = 0
        for window in sorted(made | read):
            backlog += made[window] - read[window]
            expected[*name, window * 5000] = (made[window], read[window], backlog)
    got = delivery.consumer_backlog_timeline(spark, folder).withColumn("ms", F.unix_millis("window_start")).collect()
    assert {(r.topic, r.partition, r.ms): (r.produced, r.consumed, r.backlog) for r in got} == expected


def losses(events, delays):
    """``events`` are pairs of read time and event time."""
    out, seen, top = {d: [0, 0] for d in delays}, None, None
    last = None
    for read, event in sorted(events):
        if read != last:
            seen, last = top, read
        top = event if top is None else max(top, event)
        if seen is not None:
            for d in delays:
                out[d][0] += event < seen - d
                out[d][1] += event - event % 5000 + 5000 <= seen - d
    return {d: (len(events), *counts) for d, counts in out.items()}


def test_watermark_report_matches_python(spark, folder):
    rows = sales.msg.parse_typed(sales.sale_messages(spark, folder), keep=("read_at",)).where("event_time is not null")
    events = [tuple(r) for r in rows.select(F.unix_micros("read_at"), "event_time").collect()]
    got = {r.delay_ms: (r.records, r.late_records, r.dropped_records)
           for r in delivery.watermark_delay_report(spark, folder).collect()}
    assert got == losses(events, delivery.DELAYS_MS)


def test_watermark_losses_at_the_ends_of_bigint_and_without_rows(spark):
    events = [(1, 2**63 - 1), (2, -2**63), (2, 0), (3_000_000, 2**63 - 1)]
    table = spark.createDataFrame(events, "us long, event_time long").select(
        F.timestamp_micros("us").alias("read_at"), "event_time")
    got = {r.delay_ms: tuple(r)[1:4] for r in ops.watermark_losses(table, (0, 1000)).collect()}
    assert got == losses(events, (0, 1000))
    assert [tuple(r) for r in ops.watermark_losses(table.limit(0), (0,)).collect()] == [(0, 0, 0, 0, None)]


def test_phases_and_steady_rates_match_python(spark, folder):
    runs, phases, rates = collections.defaultdict(list), {}, collections.defaultdict(list)
    for r in logs.window_log_report(spark, folder).collect():
        runs[r.log_file].append(r)
    for name, windows in runs.items():
        steady = False
        for w in sorted(windows, key=lambda w: w.window_start):
            steady = steady or w.avg_latency <= 1000
            phases.setdefault((name, "steady" if steady else "catching_up"), []).append(w)
            if steady:
                rates["window_log"].append(w.throughput)
    got = {(r.log_file, r.phase): r for r in logs.run_phase_report(spark, folder).collect()}
    assert got.keys() == phases.keys()
    for name, windows in phases.items():
        r = got[name]
        assert (r.windows, r.records, r.phase_start) == (
            len(windows), sum(w.records for w in windows), min(w.window_start for w in windows))
        assert math.isclose(r.p95, sum(w.p95 for w in windows) / len(windows))
        assert r.peak_throughput == max(w.throughput for w in windows)
    for r in progress.progress_metrics_flatten(spark, folder).collect():
        if (r.numInputRows or 0) > 0 and r.processedRowsPerSecond is not None and r.batchId not in (0, 1):
            rates["progress"].append(r.processedRowsPerSecond)
    got = {r.system: (r.samples, r.median_rate, r.min_rate, r.max_rate) for r in logs.steady_rate_comparison(spark, folder).collect()}
    assert got == {k: (len(v), sorted(v)[(len(v) - 1) // 2], min(v), max(v)) for k, v in rates.items()}


def test_sensor_feed_parses_back_to_itself(spark, folder):
    made = feeds.generate_sensor_readings(spark, folder)
    got = feeds.sensor_feed_roundtrip(spark, folder).drop("value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, made.collect()))


def test_keyed_stream_takes_any_keys(spark, small):
    last = sales.sale_messages(spark, small).agg(F.max("read_at")).first()[0]
    for keys in ((), ("region", "partition")):
        got = streams.region_window_latency_exact_stream(spark, small, keys)
        rows = sales.msg.parse_lenient(sales.sale_messages(spark, small), keep=("partition", "read_at"))
        rows = sales.lat.clamped_latency(sales.lat.stamp_processing_time(rows, "read_at"))
        batch = sales.win.exact_latency(rows, keys).where(F.col("window_end") <= F.lit(last))
        assert got.columns == batch.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, batch.collect()))


def test_text_lines_survive_a_restart(spark, small):
    table, work = sales.sale_messages(spark, small), fresh_dir(spark, "restart")
    middle = F.lit(table.agg(F.percentile_approx(F.unix_millis("read_at"), 0.5)).first()[0])
    for n, part in enumerate((F.unix_millis("read_at") < middle, F.unix_millis("read_at") >= middle)):
        replay.stage_in_order(table.where(part), f"{work}/source", "read_at", 1000, base_mtime_ms=(n + 1) * 10**12 // 2)
        stream = replay.table_stream(spark, f"{work}/source", schemas.MESSAGE, 4)
        out = streams.run_keyed_window_job(spark, stream, work, console=False)
    lines = sorted(r.value for r in spark.read.text(out["lines"]).collect())
    rows = spark.read.parquet(out["rows"])
    assert lines == sorted(r.line for r in rows.collect())
    assert rows.count() == streams.append_closed_windows(spark, small).count()
