"""Streams with lasting results: window functions, the sales archive and running totals,
against plain Python over the stored tables and across restarts."""

import datetime
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlens import schemas
from streamlens.plans import sales, streams
from streamlens.session import fresh_dir
from streamlens.sources.tables import read_table
from streamlens.streaming import replay
from streamlens.streaming.keyed_state import slower_than_percentile

MIDDLE = "2025-11-04 09:12:00"


def key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def in_two_parts(spark, folder, source):
    """Stage the sales read before ``MIDDLE``, then those after it; yields the stream each time."""
    table = read_table(spark, folder, "sale_messages")
    first = F.col("read_at") < F.lit(MIDDLE).cast("timestamp")
    for i, part in enumerate((table.filter(first), table.filter(~first))):
        replay.stage_in_order(part, source, "read_at", 1500, base_mtime_ms=1_000_000_000_000 + i * 10**11)
        yield replay.table_stream(spark, source, schemas.MESSAGE, 4)


def slow_sales(spark, folder):
    """What ``window_slow_sales`` returns, from a plain loop over closed windows."""
    rows = sales.clamped_sales(spark, folder).select(
        "region", F.unix_millis("read_at").alias("t"), "topic", "partition", "offset", "amount", "event_time", "latency").collect()
    last = max(r[0] for r in read_table(spark, folder, "sale_messages").select(F.unix_millis("read_at")).collect())
    windows = defaultdict(list)
    for r in rows:
        windows[r.region, r.t // 5000 * 5000].append(r)
    for (region, start), members in windows.items():
        if start // 5000 == last // 5000:
            continue
        latencies = sorted(r.latency for r in members)
        p99 = latencies[99 * (len(members) - 1) // 100]
        bounds = [datetime.datetime.fromtimestamp((start + d) / 1000) for d in (0, 5000)]
        yield from ((region, *bounds, *r[2:], p99) for r in members if r.latency > p99)


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_slow_sales_equal_a_plain_loop(spark, request, size):
    folder = request.getfixturevalue(size)
    found = streams.window_slow_sales(spark, folder, rows_per_batch=9000).collect()
    assert key(found) == key(slow_sales(spark, folder))


def test_window_functions_see_each_window_once_across_a_restart(spark, sf001):
    def count(window, rows):
        seen = sum(len(frame) for frame in rows)
        yield pd.DataFrame({"n": [seen], "again": [sum(len(frame) for frame in rows)]})

    work = fresh_dir(spark, "restarted")
    for messages in in_two_parts(spark, sf001, f"{work}/source"):
        got = streams.run_window_function(messages, f"{work}/found", f"{work}/checkpoint", count, "n long, again long")
    closed = streams.append_closed_windows(spark, sf001, rows_per_batch=9000)
    wanted = closed.select("region", "window_start", "window_end", "records", "records")
    assert key(got.collect()) == key(wanted.collect())


def test_percentile_function_on_ties_and_single_rows():
    slow = slower_than_percentile(50)
    frames = [pd.DataFrame({"latency": values}) for values in ([5, 1, 5], [9, 5])]
    assert [list(map(tuple, f.itertuples(index=False))) for f in slow((), frames)] == [[], [(9, 5)]]
    assert sum(map(len, slow((), [pd.DataFrame({"latency": [3]})]))) == 0


def first_read(spark, folder):
    """The earliest read of each record, and how the lenient parser judges it."""
    first = {}
    for r in sorted(read_table(spark, folder, "sale_messages").collect(), key=lambda r: r.read_at):
        first.setdefault((r.topic, r.partition, r.offset), r)
    table = spark.createDataFrame(list(first.values()), schemas.MESSAGE)
    return sales.msg.lenient_with_errors(table, keep=(*sales.COORDS, "timestamp")).collect()


def test_running_totals_carry_on_after_a_stop(spark, sf001):
    work = fresh_dir(spark, "totals")
    for messages in in_two_parts(spark, sf001, f"{work}/source"):
        totals = streams.run_region_totals(messages, f"{work}/checkpoint")
    assert key(totals.collect()) == key(sales.running_region_totals_batch(spark, sf001).collect())


def test_window_counts_in_complete_mode_equal_batch(spark, sf001):
    wanted = sales.win.window_counts(sales.clamped_sales(spark, sf001))
    assert key(streams.complete_mode_window_counts(spark, sf001).collect()) == key(wanted.collect())
