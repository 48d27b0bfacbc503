"""Jobs compared with their DuckDB reference statements."""

import datetime
import math

import duckdb
import pytest

from streamlens.plans import logs, pairs, reference_sql, sales

JOBS = {
    "scan_window_log": logs.scan_window_log,
    "window_log_report": logs.window_log_report,
    "rollup_head": logs.rollup_head,
    "report_series": logs.report_series,
    "run_throughput_summary": logs.run_throughput_summary,
    "pair_window_sum": pairs.pair_window_sum_batch,
    "tumbling_window_assign": sales.tumbling_window_assign,
    "stamp_processing_time": sales.stamp_processing_time,
}
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round((v - EPOCH).total_seconds() * 1000, 3)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["sale_messages", "sensor_messages", "pair_records", "window_log_lines", "progress_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = sorted((tuple(norm(v) for v in r) for r in JOBS[name](spark, folder).collect()), key=repr)
    exp = sorted((tuple(norm(v) for v in r) for r in duck(folder, reference_sql.statement(name))), key=repr)
    assert len(got) == len(exp)
    assert got == exp
