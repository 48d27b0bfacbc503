"""Streaming jobs, replayed over the stored topics.

In production these jobs read Kafka (``sources.topics.subscribe``). Here the
stored tables stand in for the topics: a table is staged as files in
read-time order and replayed in micro-batches of at most ``rows_per_batch``
rows, each batch read from one file per core. Each query has its own checkpoint folder under the session's
``spark.checkpoint.dir``; results land in exactly-once file sinks (append
mode) or in the memory sink (complete mode, small results), and the job
returns them as a DataFrame once all input has been read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import latency as lat
from ..operators import messages as msg
from ..functions.numbers import text_to_double
from ..functions.text import utf8_text
from ..functions.timecols import ms_timestamp
from ..session import fresh_dir
from ..sources.tables import table_path
from ..sources.topics import RECORD_COLUMNS, from_offsets
from ..streaming import replay, sinks
from ..streaming import windows as swin
from ..streaming.keyed_state import apply_to_closed_windows, rocksdb_state, slower_than_percentile
from ..streaming.progress import log_progress, progress_record
from . import sales as sales_plans

COORDS = ("topic", "partition", "offset")
WINDOW_COLUMNS = ["region", "window_start", "window_end", "records", "avg_latency_ms",
                  "p50_ms", "p95_ms", "p99_ms"]
DEFAULT_BATCH_ROWS = 100_000


def _name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def batch_layout(spark: SparkSession, rows_per_batch: int) -> tuple[int, int]:
    """Files per micro-batch (one per core, so a batch is read in parallel)
    and rows per file, such that a batch never exceeds ``rows_per_batch``."""
    files = max(1, min(spark.sparkContext.defaultParallelism, rows_per_batch))
    return files, max(1, rows_per_batch // files)


def staged_stream(spark: SparkSession, rows: DataFrame, work: str, schema, order_by: str = "read_at",
                  rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Stage ``rows`` under ``work`` in ``order_by`` order and stream them
    back in micro-batches of at most ``rows_per_batch`` rows, each read from
    several files in parallel."""
    files, per_file = batch_layout(spark, rows_per_batch)
    replay.stage_in_order(rows, work, order_by, per_file)
    return replay.table_stream(spark, work, schema, files)


def sales_stream(spark: SparkSession, folder: str, work: str,
                 rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    table = spark.read.schema(schemas.MESSAGE).parquet(table_path(folder, "sale_messages"))
    return staged_stream(spark, table, f"{work}/source", schemas.MESSAGE, "read_at", rows_per_batch)


def topic_subscription(spark: SparkSession, folder: str, topic: str = "sales", starting_offsets: str | dict = "earliest",
                       rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Subscribe to one topic of the stored log, as a stream from ``starting_offsets``, and return
    what it delivered: each offset once, although the log holds records that were read again."""
    work = fresh_dir(spark, "subscription")
    log = spark.read.schema(schemas.MESSAGE).parquet(*(table_path(folder, t) for t in ("sale_messages", "sensor_messages")))
    stream = staged_stream(spark, log, f"{work}/source", schemas.MESSAGE, "read_at", rows_per_batch)
    records = stream.filter((F.col("topic") == topic) & from_offsets(starting_offsets)).select(RECORD_COLUMNS)
    with rocksdb_state(spark):
        sinks.run_to_end(sinks.file_sink(records.dropDuplicates(COORDS), "parquet", f"{work}/records", f"{work}/checkpoint"))
    return spark.read.schema(schemas.KAFKA_RECORD).parquet(f"{work}/records")


# Running totals --------------------------------------------------------------

def region_totals_stream(messages: DataFrame, threshold: int = 150) -> DataFrame:
    """Running total amount and count of large sales per region; run it in
    complete mode so every trigger re-emits the whole table."""
    rows = msg.parse_typed(messages.filter(F.col("topic") == "sales"))
    return sales_plans.region_totals(rows, threshold)


def run_region_totals(messages: DataFrame, checkpoint: str, threshold: int = 150) -> DataFrame:
    """Run the running totals over all that ``messages`` has to read, and return them.

    A later run with the same ``checkpoint`` reads only what was added since, and carries
    on from the totals. These stay in the checkpoint, not on the driver.
    """
    sinks.run_to_end(sinks.unsaved_sink(region_totals_stream(messages, threshold), checkpoint))
    return stored_region_totals(messages.sparkSession, checkpoint)


def stored_region_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals in the checkpoint of a running-totals query, as of its last batch."""
    return sinks.state_rows(spark, checkpoint).select(
        "region", F.col("sum").alias("total_amount"), F.col("count").alias("region_occurrence_count"))


def running_region_totals(spark: SparkSession, folder: str, threshold: int = 150,
                          rows_per_batch: int = DEFAULT_BATCH_ROWS, starting_offsets: str | dict = "earliest") -> DataFrame:
    """Replay the sales topic through the running-totals query (complete
    mode, checkpointed) and return its last result. ``starting_offsets`` may
    give the first offset to read of each partition."""
    work = fresh_dir(spark, "region-totals")
    messages = sales_stream(spark, folder, work, rows_per_batch).filter(from_offsets(starting_offsets))
    return run_region_totals(messages, f"{work}/checkpoint", threshold)


def console_sink(spark: SparkSession, folder: str, label: str = "region totals") -> DataFrame:
    """Print every trigger of the running totals in full under a label;
    return the final table."""
    work = fresh_dir(spark, "console")
    totals = region_totals_stream(sales_stream(spark, folder, work))
    sinks.run_to_end(sinks.console_sink(totals, f"{work}/checkpoint", "complete", label))
    return stored_region_totals(spark, f"{work}/checkpoint")


# Keyed exact latency -----------------------------------------------------------

def keyed_latency_frames(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keyed exact-latency stream and its rejects.

    Payloads are parsed leniently; rejected ones go to the second frame with
    their error. Accepted sales are stamped with their read time, latency is
    clamped at zero, and each (region, 5 s window) is emitted once when it
    closes (watermark 0 s on the read time), with its text line.
    """
    rows = msg.lenient_with_errors(messages.filter(F.col("topic") == "sales"), keep=(*COORDS, "read_at"))
    good = msg.accepted(rows, (*COORDS, "read_at"))
    bad = msg.rejected(rows, COORDS)
    good = lat.clamped_latency(lat.stamp_processing_time(good, "read_at"))
    stats = swin.exact_latency_stream(good, ("region",), "read_at", "latency", 5)
    lines = sales_plans.window_lines(stats, 5)
    return lines.select(*WINDOW_COLUMNS, "line"), bad


def _output_folder(spark: SparkSession, work: str) -> str:
    """The job's ``latency_output/yyyyMMdd_HHmmss`` folder: the one that an earlier run
    with this work folder began, as the text sink's checkpoint belongs to it, else a
    new one named after the start."""
    base = f"{work}/latency_output"
    begun = replay.subfolders(spark, base)
    return begun[0] if begun else f"{base}/{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}"


def run_keyed_window_job(spark: SparkSession, messages: DataFrame, work: str,
                         console: bool = True) -> dict:
    """Run the keyed exact-latency job to the end of its input.

    The windows are computed once, into Parquet; their text lines and, optionally, the
    console output are streamed from there. Rejected payloads get a table of their own, by a
    query that runs beside that of the windows. Each query has its own checkpoint, and
    rerunning with the same ``work`` folder resumes them all.
    """
    windows, bad = keyed_latency_frames(messages)
    out = {"rows": f"{work}/windows", "rejects": f"{work}/quarantine",
           "lines": _output_folder(spark, work)}
    sinks.run_together(sinks.file_sink(windows, "parquet", out["rows"], f"{work}/checkpoints/windows"),
                       sinks.file_sink(bad, "parquet", out["rejects"], f"{work}/checkpoints/quarantine"))
    closed = spark.readStream.schema(windows.schema).parquet(out["rows"])
    sinks.run_to_end(sinks.file_sink(closed.select("line"), "text", out["lines"], f"{work}/checkpoints/lines"))
    if console:
        sinks.run_to_end(sinks.console_sink(closed.select("region", "line"), f"{work}/checkpoints/console",
                                            "append", "WINDOW_STATS"))
    return out


def keyed_window_latency_exact(spark: SparkSession, folder: str, console: bool = True,
                               rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Replay the sales topic through the keyed exact-latency job and return
    every window it emitted, with its line."""
    work = fresh_dir(spark, "keyed-latency")
    out = run_keyed_window_job(spark, sales_stream(spark, folder, work, rows_per_batch), work, console)
    return spark.read.parquet(out["rows"])


def window_line_text_sink(spark: SparkSession, folder: str,
                          rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """The lines the keyed job wrote into its new output folder, read back."""
    work = fresh_dir(spark, "window-lines")
    windows, _ = keyed_latency_frames(sales_stream(spark, folder, work, rows_per_batch))
    path = _output_folder(spark, work)
    sinks.run_to_end(sinks.file_sink(windows.select("line"), "text", path, f"{work}/checkpoints/lines"))
    return spark.read.text(path).select(F.col("value").alias("line"))


def closed_windows_query(messages: DataFrame, path: str, checkpoint: str):
    """The append-mode writer of closed region windows (no line)."""
    windows, _ = keyed_latency_frames(messages)
    return sinks.file_sink(windows.select(*WINDOW_COLUMNS), "parquet", path, checkpoint)


def append_closed_windows(spark: SparkSession, folder: str,
                          rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Each closed region window, emitted once in append mode."""
    work = fresh_dir(spark, "closed-windows")
    stream = sales_stream(spark, folder, work, rows_per_batch)
    sinks.run_to_end(closed_windows_query(stream, f"{work}/windows", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/windows")


def region_window_latency_exact_stream(spark: SparkSession, folder: str, keys: Sequence[str] = ("region", "partition"),
                                       rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Exact latency summary of each closed window, per combination of ``keys``: any of
    topic, partition, region and amount, or none for one row per window."""
    work = fresh_dir(spark, "keyed-windows")
    stream = sales_stream(spark, folder, work, rows_per_batch)
    rows = msg.parse_lenient(stream, keep=("topic", "partition", "read_at"))
    rows = lat.clamped_latency(lat.stamp_processing_time(rows, "read_at"))
    stats = swin.exact_latency_stream(rows, keys, "read_at", "latency", 5).drop("latency_sum")
    sinks.run_to_end(sinks.file_sink(stats, "parquet", f"{work}/windows", f"{work}/checkpoint"))
    return spark.read.schema(stats.schema).parquet(f"{work}/windows")


def checkpoint_resume_windows(spark: SparkSession, folder: str, split_ms: int | None = None,
                              rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Run the closed-window job on the sales read before ``split_ms``, stop,
    add the rest and restart from the same checkpoint; return everything
    both runs emitted. ``split_ms`` defaults to the middle of the read times."""
    table = spark.read.schema(schemas.MESSAGE).parquet(table_path(folder, "sale_messages"))
    if split_ms is None:
        r = table.agg(F.min(F.unix_millis("read_at")).alias("a"), F.max(F.unix_millis("read_at")).alias("b")).first()
        split_ms = (int(r["a"]) + int(r["b"])) // 2
    work = fresh_dir(spark, "resume-windows")
    split = F.unix_millis("read_at") < F.lit(split_ms)
    src = f"{work}/source"
    files, per_file = batch_layout(spark, rows_per_batch)
    replay.stage_in_order(table.filter(split), src, "read_at", per_file, base_mtime_ms=1_000_000_000_000)
    for run in (1, 2):
        if run == 2:
            replay.stage_in_order(table.filter(~split), src, "read_at", per_file,
                                  base_mtime_ms=1_500_000_000_000)
        stream = replay.table_stream(spark, src, schemas.MESSAGE, files)
        sinks.run_to_end(closed_windows_query(stream, f"{work}/windows", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/windows")


# User functions on windows -------------------------------------------------------

SLOW_SALES = "topic string, partition int, offset long, amount int, event_time long, latency long, p99_ms long"


def run_window_function(messages: DataFrame, path: str, checkpoint: str, function: Callable, schema: str) -> DataFrame:
    """Call ``function`` on the accepted sales of each closed region window, and write what it
    yields to ``path``; see ``streaming.keyed_state.apply_to_closed_windows``.

    A later run with the same folders carries on: windows already handled are not handled again.
    """
    spark = messages.sparkSession
    sales = lat.clamped_latency(lat.stamp_processing_time(msg.parse_lenient(messages, keep=(*COORDS, "read_at")), "read_at"))
    found = apply_to_closed_windows(sales.drop("processing_time"), function, schema)
    with rocksdb_state(spark):
        sinks.run_to_end(sinks.file_sink(found, "parquet", path, checkpoint))
    return spark.read.schema(found.schema).parquet(path)


def window_slow_sales(spark: SparkSession, folder: str, function: Callable = slower_than_percentile(99),
                      schema: str = SLOW_SALES, rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Replay the sales topic and list the sales of each closed region window that were slower
    than its exact p99, or what another ``function`` finds in the window."""
    work = fresh_dir(spark, "slow-sales")
    return run_window_function(sales_stream(spark, folder, work, rows_per_batch), f"{work}/found", f"{work}/checkpoint",
                               function, schema)


# Window counts -----------------------------------------------------------------

def complete_mode_window_counts(spark: SparkSession, folder: str,
                                rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Accepted sales per region and read-time window, re-emitted whole on
    every trigger; returns the last result."""
    work = fresh_dir(spark, "complete-counts")
    rows = msg.parse_lenient(sales_stream(spark, folder, work, rows_per_batch), keep=("read_at",))
    counts = swin.counts_stream(rows, ("region",), "read_at", 5)
    sinks.run_to_end(sinks.unsaved_sink(counts, f"{work}/checkpoint"))
    return sinks.state_rows(spark, f"{work}/checkpoint").select(
        "region", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("count").alias("records"))


def event_time_watermark_counts(spark: SparkSession, folder: str, delay: str = "2 seconds",
                                rows_per_batch: int = 20_000) -> DataFrame:
    """Accepted sales per 5 s event-time window with ``delay`` of allowed
    disorder, in append mode; rows behind the watermark are dropped."""
    work = fresh_dir(spark, "event-time-counts")
    rows = msg.parse_lenient(sales_stream(spark, folder, work, rows_per_batch), keep=())
    rows = rows.withColumn("event_ts", ms_timestamp(F.col("event_time")))
    counts = swin.counts_stream(rows, (), "event_ts", 5, delay)
    sinks.run_to_end(sinks.file_sink(counts, "parquet", f"{work}/counts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/counts")


# Micro-batch latency and progress ----------------------------------------------

def microbatch_window_latency(spark: SparkSession, folder: str, progress_log: str | None = None,
                              interval: str = "100 milliseconds",
                              rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Global per-window count, approximate percentiles, mean latency and
    throughput of the sales topic, triggered every ``interval`` with at most
    ``rows_per_batch`` records per batch, complete mode; a flattened progress
    record per batch is appended to ``progress_log`` (JSON lines) as soon as the batch is done."""
    work = fresh_dir(spark, "microbatch-latency")
    rows = msg.parse_typed(sales_stream(spark, folder, work, rows_per_batch).filter(F.col("topic") == "sales"),
                           keep=("read_at",))
    rows = lat.signed_latency(lat.stamp_processing_time(rows, "read_at"))
    stats = swin.approx_latency_stream(rows, "read_at", "latency_ms", 5)
    name = _name("microbatch_latency")
    writer = sinks.memory_sink(stats, name, f"{work}/checkpoint").trigger(processingTime=interval)
    sinks.await_progress(sinks.start(writer), stop_when_idle=True,
                         on_reports=log_progress(spark, progress_log or f"{work}/progress"))
    return spark.table(name)


def microbatch_trigger_run(spark: SparkSession, folder: str, interval: str = "100 milliseconds",
                           rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Run the sales stream every ``interval`` with at most ``rows_per_batch``
    records per batch; one row per batch that read data."""
    work = fresh_dir(spark, "trigger-run")
    stream = sales_stream(spark, folder, work, rows_per_batch)
    writer = (stream.writeStream.format("noop").option("checkpointLocation", f"{work}/checkpoint")
              .trigger(processingTime=interval))
    reports = sinks.await_progress(sinks.start(writer), stop_when_idle=True)
    rows = [(r["batchId"], r["numInputRows"]) for r in map(progress_record, reports) if r["numInputRows"]]
    return spark.createDataFrame(sorted(rows), "batchId bigint, numInputRows bigint")


# Record latency ------------------------------------------------------------------

def start_continuous(records: DataFrame, writer_format: str, options: dict, checkpoint: str,
                     interval: str = "1 second"):
    """Start the stateless record-latency query with a continuous trigger.

    Continuous processing needs a source and sink that support it (Kafka,
    ``rate``, memory, console) and one free core per source partition; the
    file sink does not take a continuous trigger.
    """
    return (sales_plans.record_latency(records).writeStream.format(writer_format).options(**options)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(continuous=interval).start())


def record_latency_json_sink(spark: SparkSession, folder: str,
                             rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Append each sales record with its broker latency as JSON lines (micro-
    batch, checkpointed) and read the folder back."""
    work = fresh_dir(spark, "record-latency")
    records = sales_plans.record_latency(sales_stream(spark, folder, work, rows_per_batch)
                                         .filter(F.col("topic") == "sales"))
    sinks.run_to_end(sinks.file_sink(records, "json", f"{work}/records", f"{work}/checkpoint"))
    return spark.read.schema(schemas.RECORD_LATENCY).json(f"{work}/records")


# Pairs ---------------------------------------------------------------------------

def replay_table_stream(spark: SparkSession, folder: str, table: str = "pair_records",
                        order_by: str = "emitted_at", rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Replay a stored table in micro-batches of at most ``rows_per_batch``
    rows; the query stops by itself when the input is used up. Returns all
    delivered rows."""
    work = fresh_dir(spark, "replay")
    schema = schemas.PAIR if table == "pair_records" else None
    stored = spark.read.schema(schema).parquet(table_path(folder, table)) if schema else \
        spark.read.parquet(table_path(folder, table))
    stream = staged_stream(spark, stored, f"{work}/source", stored.schema, order_by, rows_per_batch)
    sinks.run_to_end(sinks.file_sink(stream, "parquet", f"{work}/rows", f"{work}/checkpoint"))
    return spark.read.schema(stored.schema).parquet(f"{work}/rows")


def pair_window_sum(spark: SparkSession, folder: str, length_s: int = 5,
                    rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Replay the pair records and sum values per key in windows of their
    emit time (complete mode); returns the final result."""
    work = fresh_dir(spark, "pair-sums")
    stored = spark.read.schema(schemas.PAIR).parquet(table_path(folder, "pair_records"))
    stream = staged_stream(spark, stored, f"{work}/source", schemas.PAIR, "emitted_at", rows_per_batch)
    sums = swin.sums_stream(stream, ("key",), "emitted_at", "value", length_s)
    sinks.run_to_end(sinks.unsaved_sink(sums, f"{work}/checkpoint"))
    return sinks.state_rows(spark, f"{work}/checkpoint").select(
        "key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("sum").alias("total"))


# Sensor topic ----------------------------------------------------------------------

def sensor_window_mean_stream(spark: SparkSession, folder: str, length_s: int = 10,
                              rows_per_batch: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Replay the sensor topic from its earliest record and emit, per closed
    read-time window, the count and mean of the bare-number messages."""
    work = fresh_dir(spark, "sensor-mean")
    table = spark.read.schema(schemas.MESSAGE).parquet(table_path(folder, "sensor_messages"))
    stream = staged_stream(spark, table, f"{work}/source", schemas.MESSAGE, "read_at", rows_per_batch)
    numbers = stream.filter(F.col("topic") == "sensor_topic").select(
        "read_at", text_to_double(utf8_text(F.col("value"))).alias("number"))
    means = swin.numeric_mean_stream(numbers, "read_at", "number", length_s)
    sinks.run_to_end(sinks.file_sink(means, "parquet", f"{work}/means", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/means")
