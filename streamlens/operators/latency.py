"""Processing clocks and the three latency definitions.

* signed: processing clock minus event time, negative under clock skew;
* clamped: the same floored at zero;
* broker: the record's broker timestamp minus event time.
Clocks are columns of the input, so results never depend on when a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import epoch_ms


def stamp_processing_time(df: DataFrame, clock: str = "read_at",
                          name: str = "processing_time") -> DataFrame:
    """Add the clock column as epoch milliseconds (rounded down)."""
    return df.withColumn(name, epoch_ms(F.col(clock)))


def signed_latency(df: DataFrame, processing: str = "processing_time",
                   event: str = "event_time", name: str = "latency_ms") -> DataFrame:
    """``processing - event``; null when either is null or on overflow."""
    return df.withColumn(name, F.try_subtract(F.col(processing), F.col(event)))


def clamped_latency(df: DataFrame, processing: str = "processing_time",
                    event: str = "event_time", name: str = "latency") -> DataFrame:
    """``processing - event`` floored at zero; null stays null."""
    d = F.try_subtract(F.col(processing), F.col(event))
    return df.withColumn(name, F.when(d.isNotNull(), F.greatest(d, F.lit(0).cast("bigint"))))


def broker_latency(df: DataFrame, timestamp: str = "timestamp", event: str = "event_time",
                   name: str = "latency_ms") -> DataFrame:
    """Latency against the broker record timestamp, signed."""
    return signed_latency(stamp_processing_time(df, timestamp), "processing_time", event, name)
