"""Epoch-millisecond clocks, tumbling-window bounds and UTC text.

All helpers are independent of the session time zone: timestamps are treated
as instants and text is always UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_SECONDS = "yyyy-MM-dd HH:mm:ss"


def epoch_ms(ts: Column) -> Column:
    """Instant as epoch milliseconds, rounded down."""
    return F.unix_millis(ts)


# Largest epoch-millisecond magnitude whose timestamp fits in microseconds.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def ms_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null beyond the timestamp range."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def window_floor(ms: Column, length_ms: int) -> Column:
    """Start of the epoch-aligned window of ``length_ms`` holding ``ms``; null if it
    lies below the smallest BIGINT."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(length_ms)))


def utc_text(ms: Column, fmt: str = UTC_SECONDS) -> Column:
    """Epoch milliseconds formatted as UTC wall-clock text."""
    wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def parse_utc(text: Column, fmt: str = UTC_SECONDS) -> Column:
    """Wall-clock text read as UTC; null when it does not fit ``fmt``."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


DAY_MS = 86_400_000
YEAR_1_MS, YEAR_10000_MS = -62_135_596_800_000, 253_402_300_800_000


def utc_date(ms: Column) -> Column:
    """The UTC date of epoch milliseconds; null outside the years 1 to 9999."""
    inside = (ms >= YEAR_1_MS) & (ms < YEAR_10000_MS)
    return F.when(inside, F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int")))
