"""DuckDB statements stating what some jobs return, used to test them.

Each ``<name>.sql`` file beside this module computes the query of that name
over views named after the stored tables. ``{other}`` placeholders inline the
statement of another query.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
NAMES = ["scan_window_log", "window_log_report", "rollup_head", "report_series",
         "run_throughput_summary", "pair_window_sum", "tumbling_window_assign", "stamp_processing_time"]


def statement(name: str) -> str:
    """The DuckDB statement of query ``name``, with references inlined."""
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = "\n".join(line for line in f.read().splitlines() if not line.startswith("--"))
    for other in NAMES:
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, statement(other))
    return text.strip()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in NAMES}
