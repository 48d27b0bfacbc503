"""Jobs over the stored tables, checked against brute-force Python models."""

import collections
import json
import math

import pytest

from streamlens.plans import feeds, logs, pairs, progress, sales
from tests import models


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def model_sales(folder):
    return models.lenient_sales(folder)


def ms(ts):
    return models.epoch_ms(ts.replace(tzinfo=models.EPOCH.tzinfo)) if ts.tzinfo is None else models.epoch_ms(ts)


def test_lenient_parse_matches_python(spark, folder, model_sales):
    got = collections.Counter(map(tuple, sales.parse_sale_lenient(spark, folder).collect()))
    exp = collections.Counter((s["topic"], s["partition"], s["offset"], s["region"], s["amount"], s["event_time"])
                              for s in model_sales)
    assert got == exp
    total = len(models.rows(folder, "sale_messages"))
    assert sales.quarantine_malformed_sales(spark, folder).count() + sum(exp.values()) == total


def test_window_latency_exact_matches_python(spark, folder, model_sales):
    exp = models.exact_windows(model_sales)
    got = {(r.region, ms(r.window_start)): (r.records, r.avg_latency_ms, r.p50_ms, r.p95_ms, r.p99_ms)
           for r in sales.window_latency_exact(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[0] == e[0] and g[2:] == e[2:] and math.isclose(g[1], e[1], rel_tol=1e-12), k


def test_global_windows_add_up_over_regions(spark, folder, model_sales):
    exp = models.exact_windows(model_sales, keyed=False)
    rows = sales.global_window_latency_exact(spark, folder).collect()
    got = {ms(r.window_start): (r.records, r.p50_ms, r.p95_ms, r.p99_ms, r.throughput_rps) for r in rows}
    assert got == {k[1]: (e[0], e[2], e[3], e[4], e[0] / 5.0) for k, e in exp.items()}


def test_keyed_sum_matches_python(spark, folder, model_sales):
    exp = collections.Counter()
    for s in model_sales:
        exp[(s["region"], s["t"] - s["t"] % 5000)] += s["amount"]
    got = {(r.region, ms(r.window_start)): r.total for r in sales.window_keyed_sum(spark, folder).collect()}
    assert got == dict(exp)


def test_event_time_counts_match_python(spark, folder, model_sales):
    exp = collections.Counter((s["region"], s["event_time"] - s["event_time"] % 5000) for s in model_sales)
    got = {(r.region, ms(r.window_start)): r.records for r in sales.event_time_window_counts(spark, folder).collect()}
    assert got == dict(exp)


def test_format_window_line_round_trips_through_the_log_scan(spark, folder):
    lines = sales.format_window_line(spark, folder)
    stats = {(r.region, r.window_start): r for r in sales.window_latency_exact(spark, folder).collect()}
    for r in lines.collect():
        m = models.WINDOW_LINE.search(r.line)
        s = stats[(r.region, r.window_start)]
        assert int(m.group(3)) == s.records and float(m.group(4)) == pytest.approx(s.avg_latency_ms, abs=0.00501)
        assert (int(m.group(5)), int(m.group(6)), int(m.group(7))) == (s.p50_ms, s.p95_ms, s.p99_ms)


def test_scan_window_log_matches_python(spark, folder):
    exp = models.scan_lines(models.rows(folder, "window_log_lines"))
    got = [(r.log_file, r.line_no, r.window_start, r.window_end, r.records, r.avg_latency_ms,
            r.p50_ms, r.p95_ms, r.p99_ms) for r in logs.scan_window_log(spark, folder).collect()]
    norm = lambda rows: sorted((a, b, ms(c), ms(d), *rest) for a, b, c, d, *rest in rows)
    assert norm(got) == norm(exp)


def test_rollup_matches_python(spark, folder):
    lines = models.scan_lines(models.rows(folder, "window_log_lines"))
    groups = collections.defaultdict(list)
    for f, _, s, _e, rec, a, p50, p95, p99 in lines:
        groups[(f, models.epoch_ms(s))].append((rec, a, p50, p95, p99))
    got = {(r.log_file, ms(r.window_start)): r for r in logs.window_log_report(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, v in groups.items():
        r = got[k]
        n = len(v)
        assert r.records == sum(x[0] for x in v) and r.throughput == r.records / 5.0
        assert r.avg_latency == pytest.approx(sum(x[1] for x in v) / n, rel=1e-12)
        assert (r.p50, r.p95, r.p99) == pytest.approx([sum(x[i] for x in v) / n for i in (2, 3, 4)], rel=1e-12)
    head = logs.rollup_head(spark, folder).collect()
    assert [(h.window_start, h.log_file) for h in head] == sorted((x.window_start, x.log_file) for x in got.values())[:5]


def test_progress_flatten_keeps_each_report_once(spark, folder):
    flat = progress.progress_metrics_flatten(spark, folder).collect()
    full = collections.Counter((r.run_id, r.batchId) for r in flat if r.run_id is not None)
    assert all(c == 1 for c in full.values())
    exp_full, exp_other = set(), set()
    for r in models.rows(folder, "progress_lines"):
        try:
            d = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        if "runId" in d and "durationMs" in d:
            exp_full.add((d["runId"], d.get("batchId")))
        else:
            exp_other.add((r["log_file"], r["line"]))
    assert set(full) == exp_full
    assert sum(1 for r in flat if r.run_id is None) == len(exp_other)


def test_rate_summary_counts_batches_with_rows(spark, folder):
    flat = [r for r in progress.progress_metrics_flatten(spark, folder).collect() if (r.numInputRows or 0) > 0]
    summary = {(r.log_file, r.run_id): r for r in progress.progress_rate_summary(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for r in flat:
        groups[(r.log_file, r.run_id)].append(r)
    assert summary.keys() == groups.keys()
    for k, rs in groups.items():
        s = summary[k]
        rates = sorted(r.processedRowsPerSecond for r in rs if r.processedRowsPerSecond is not None)
        assert s.batches == len(rs) and s.total_rows == sum(r.numInputRows for r in rs)
        if rates:
            assert s.median_processed_rate == rates[(len(rates) - 1) // 2]
            assert s.max_processed_rate == rates[-1]


def test_pair_sums_add_up_per_key(spark, folder):
    exp = collections.defaultdict(int)
    for r in models.rows(folder, "pair_records"):
        if r["value"] is not None:
            exp[r["key"]] += r["value"]
    got = collections.defaultdict(int)
    for r in pairs.pair_window_sum_batch(spark, folder).collect():
        got[r.key] += r.total or 0
    assert {k: v for k, v in got.items() if v or k in exp} == {k: v for k, v in exp.items()}


def test_topic_subscribe_returns_each_offset_once(spark, folder):
    stored = {(r["topic"], r["partition"], r["offset"]) for r in models.rows(folder, "sale_messages")}
    got = feeds.topic_subscribe(spark, folder).select("topic", "partition", "offset").collect()
    assert len(got) == len(stored) and set(map(tuple, got)) == stored
    assert feeds.topic_subscribe(spark, folder, starting_offsets="latest").count() == 0
    assert feeds.topic_subscribe(spark, folder, topic="sensor_topic").count() == \
        len({(r["partition"], r["offset"]) for r in models.rows(folder, "sensor_messages")})
