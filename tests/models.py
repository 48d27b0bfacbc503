"""Brute-force Python models of the jobs, row by row, used as test oracles."""

import collections
import datetime
import json
import math
import re

import pyarrow.parquet as pq

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
INT_TEXT = re.compile(r"^[+-]?\d(?:_?\d)*$")


def epoch_ms(ts):
    d = ts - EPOCH
    return (d.days * 86400 * 10**6 + d.seconds * 10**6 + d.microseconds) // 1000


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def coerce_int(x):
    """Python's int() on a JSON value, or None when it raises."""
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return None if math.isnan(x) or math.isinf(x) else int(x)
    if isinstance(x, str):
        s = x.strip()
        if not INT_TEXT.match(s):
            return None
        try:
            return int(s)
        except ValueError:
            return None
    return None


def lenient(value, clock_ms):
    """(region, amount, event_time) or None when the payload is rejected."""
    if value is None:
        return None
    try:
        d = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    region = d.get("region")
    if region is not None and not isinstance(region, str):
        return None
    amount = coerce_int(d["amount"]) if "amount" in d else 0
    event = coerce_int(d["event_time"]) if "event_time" in d else clock_ms
    if amount is None or event is None:
        return None
    if not -2**31 <= amount < 2**31 or not -2**63 <= event < 2**63:
        return None
    return region, amount, event


def lenient_sales(folder):
    out = []
    for r in rows(folder, "sale_messages"):
        t = epoch_ms(r["read_at"])
        parsed = lenient(r["value"], t)
        if parsed is not None:
            out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                        "region": parsed[0], "amount": parsed[1], "event_time": parsed[2], "t": t})
    return out


def lower_rank(values, p):
    values = sorted(values)
    return values[p * (len(values) - 1) // 100]


def exact_windows(sales, keyed=True, length_ms=5000):
    groups = collections.defaultdict(list)
    for s in sales:
        key = (s["region"] if keyed else None, s["t"] - s["t"] % length_ms)
        groups[key].append(max(s["t"] - s["event_time"], 0))
    return {k: (len(v), sum(v) / len(v), lower_rank(v, 50), lower_rank(v, 95), lower_rank(v, 99))
            for k, v in groups.items()}


NUMBER = re.compile(r"^[+-]?(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?$")


def python_float(text):
    """float(text) when the text is a number by the documented rule."""
    try:
        return float(text)
    except ValueError:
        return None


WINDOW_LINE = re.compile(r"window_start=(.*?), window_end=(.*?), records=(\d+), avg_latency_ms=(.*?), "
                         r"p50_ms=(\d+), p95_ms=(\d+), p99_ms=(\d+)")


def scan_lines(lines):
    out = []
    for r in lines:
        m = WINDOW_LINE.search(r["line"])
        if not m:
            continue
        try:
            s = datetime.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc)
            e = datetime.datetime.strptime(m.group(2), "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc)
            a = m.group(4)
            if not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", a):
                continue
            a = float(a)
        except ValueError:
            continue
        out.append((r["log_file"], r["line_no"], s, e, int(m.group(3)), a,
                    int(m.group(5)), int(m.group(6)), int(m.group(7))))
    return out
