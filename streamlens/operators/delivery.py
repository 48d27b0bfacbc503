"""What a consumer received from a topic, and when: delivery audit, backlog, lateness.

A record is named by topic, partition and offset. Rows that repeat an offset are the
same record read again; the earliest reading describes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_ms, ms_timestamp, window_floor

PARTITION = ("topic", "partition")


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, offset range and gaps, records read
    again, exact copies of rows, and records that a producer sent twice.

    Payloads are compared by their SHA-256 digest, so they are never shuffled.
    """
    content = F.struct("key", F.sha2("value", 256).alias("value"), "timestamp")
    readings = messages.groupBy(*PARTITION, "offset", "read_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min(content).alias("content"))
    records = readings.groupBy(*PARTITION, "offset").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("readings"),
        F.min_by("content", "read_at").alias("content"))
    sent = records.groupBy(*PARTITION, "content").agg(
        F.sum("rows").alias("rows"), F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    totals = sent.groupBy(*PARTITION).agg(
        F.sum("rows").alias("rows"), F.sum("records").alias("records"), F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"), F.sum("readings").alias("_readings"), F.count(F.lit(1)).alias("_contents"))
    return totals.select(
        *PARTITION, "rows", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_readings") - F.col("records")).alias("rereads"),
        (F.col("rows") - F.col("_readings")).alias("copies"),
        (F.col("records") - F.col("_contents")).alias("resends"))


def backlog_timeline(messages: DataFrame, length_s: int = 5) -> DataFrame:
    """Per topic partition and window: records produced, records consumed, and those
    still waiting at the window's end. Windows in which nothing happened have no row.

    Fast producer clocks can make the backlog negative for a while.
    """
    records = messages.groupBy(*PARTITION, "offset").agg(F.min(F.struct("read_at", "timestamp")).alias("first"))
    start = lambda clock: window_floor(epoch_ms(F.col(f"first.{clock}")), length_s * 1000)
    happened = lambda clock, made, read: F.struct(
        start(clock).alias("_ws"), F.lit(made).cast("bigint").alias("made"), F.lit(read).cast("bigint").alias("read"))
    moves = records.select(*PARTITION, F.inline(F.array(happened("timestamp", 1, 0), happened("read_at", 0, 1))))
    counts = moves.groupBy(*PARTITION, "_ws").agg(F.sum("made").alias("produced"), F.sum("read").alias("consumed"))
    so_far = Window.partitionBy(*PARTITION).orderBy("_ws").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        *PARTITION, ms_timestamp(F.col("_ws")).alias("window_start"),
        ms_timestamp(F.col("_ws") + length_s * 1000).alias("window_end"), "produced", "consumed",
        F.sum(F.col("produced") - F.col("consumed")).over(so_far).alias("backlog"))


def watermark_losses(events: DataFrame, delays_ms: Sequence[int], length_s: int = 5) -> DataFrame:
    """For each allowed delay, how many ``events`` (``event_time`` in ms, ``read_at``) come
    late, and how many fall into a window that is closed by then.

    An event is held against the greatest event time read strictly before it. That
    maximum is built in two steps, over whole seconds and inside each, so that no task
    orders all events; only one row per second of reading passes through a single task.
    """
    micros = F.unix_micros("read_at")
    counts = (events.where("event_time is not null").groupBy(micros.alias("_us"), "event_time")
              .agg(F.count(F.lit(1)).alias("_n")).withColumn("_s", F.expr("_us div 1000000")))
    before = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    seconds = counts.groupBy("_s").agg(F.max("event_time").alias("_top")).select("_s", F.max("_top").over(before).alias("_top"))
    inside = Window.partitionBy("_s").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("_top", F.max("event_time").over(inside)).cast("decimal(20,0)")
    time = F.col("event_time").cast("decimal(20,0)")
    held = counts.join(seconds, "_s").select("_n", (seen - time).alias("_lag"), (
        seen - time + F.pmod("event_time", F.lit(length_s * 1000)) - length_s * 1000).alias("_closed"))
    total = lambda met: F.coalesce(F.sum(F.when(met, F.col("_n"))), F.lit(0))
    rows = held.agg(total(F.lit(True)).alias("records"), F.array(*(F.struct(
        F.lit(d).cast("bigint").alias("delay_ms"), total(F.col("_lag") > d).alias("late_records"),
        total(F.col("_closed") >= d).alias("dropped_records")) for d in delays_ms)).alias("_delays"))
    return rows.select("records", F.inline("_delays")).select(
        "delay_ms", "records", "late_records", "dropped_records",
        F.try_divide("dropped_records", "records").alias("dropped_share"))
