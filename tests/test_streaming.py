"""Streaming jobs: stream equals batch, restart from checkpoint, late data."""

import datetime

import pytest
from pyspark.sql import functions as F

from streamlens import schemas
from streamlens.plans import sales, streams
from streamlens.session import fresh_dir
from streamlens.streaming import replay, sinks
from streamlens.streaming.keyed_state import rocksdb_state

UTC = datetime.timezone.utc
COLS = streams.WINDOW_COLUMNS


def key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_append_mode_emits_exactly_the_closed_windows(spark, sf001):
    batch = sales.window_latency_exact(spark, sf001)
    last = spark.read.parquet(f"{sf001}/sale_messages.parquet").agg(F.max("read_at")).first()[0]
    closed = batch.filter(F.col("window_end") <= F.lit(last))
    got = streams.append_closed_windows(spark, sf001, rows_per_batch=6000)
    assert got.groupBy("region", "window_start").count().filter("count > 1").count() == 0
    assert key(got.select(*COLS).collect()) == key(closed.select(*COLS).collect())


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, sf001):
    whole = streams.append_closed_windows(spark, sf001, rows_per_batch=8000)
    resumed = streams.checkpoint_resume_windows(spark, sf001, rows_per_batch=8000)
    assert key(resumed.collect()) == key(whole.collect())


def test_complete_mode_equals_batch(spark, sf001):
    got = streams.complete_mode_window_counts(spark, sf001, rows_per_batch=9000)
    batch = sales.window_keyed_sum(spark, sf001)
    assert got.count() == batch.count()
    assert got.agg(F.sum("records")).first()[0] == sales.parse_sale_lenient(spark, sf001).count()


def test_running_totals_equal_batch(spark, sf001):
    got = streams.running_region_totals(spark, sf001, rows_per_batch=7000)
    assert key(got.collect()) == key(sales.running_region_totals_batch(spark, sf001).collect())


def test_pair_replay_returns_the_table(spark, sf001):
    got = streams.replay_table_stream(spark, sf001, rows_per_batch=300)
    stored = spark.read.parquet(f"{sf001}/pair_records.parquet")
    assert key(got.collect()) == key(stored.collect())
    sums = streams.pair_window_sum(spark, sf001, rows_per_batch=300)
    from streamlens.plans import pairs
    assert key(sums.collect()) == key(pairs.pair_window_sum_batch(spark, sf001).collect())


def test_microbatches_respect_the_cap(spark, sf001):
    runs = streams.microbatch_trigger_run(spark, sf001, rows_per_batch=5000).collect()
    total = spark.read.parquet(f"{sf001}/sale_messages.parquet").count()
    assert sum(r.numInputRows for r in runs) == total
    assert all(1 <= r.numInputRows <= 5000 for r in runs) and len(runs) >= total // 5000
    ids = [r.batchId for r in runs]
    assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_microbatch_latency_logs_progress(spark, sf001):
    log = fresh_dir(spark, "progress-log")
    stats = streams.microbatch_window_latency(spark, sf001, progress_log=log, rows_per_batch=10000)
    assert stats.agg(F.sum("records")).first()[0] == spark.read.parquet(f"{sf001}/sale_messages.parquet").count()
    logged = spark.read.schema(schemas.PROGRESS_RECORD).json(log)
    assert logged.filter("numInputRows > 0").agg(F.sum("numInputRows")).first()[0] == \
        spark.read.parquet(f"{sf001}/sale_messages.parquet").count()


def test_continuous_trigger_computes_record_latency(spark):
    # Rate rows become made-up sale messages so the stateless job runs under
    # a continuous trigger.
    rate = (spark.readStream.format("rate").option("rowsPerSecond", 50).option("numPartitions", 1).load()
            .select(F.lit("sales").alias("topic"), F.col("timestamp"),
                    F.to_json(F.struct(F.lit("north").alias("region"), (F.col("value") % 100).cast("int").alias("amount"),
                                       (F.unix_millis("timestamp") - 5).alias("event_time"))).cast("binary").alias("value")))
    name = "continuous_latency_test"
    q = streams.start_continuous(rate, "memory", {"queryName": name}, fresh_dir(spark, "continuous"))
    try:
        import time
        deadline = time.time() + 60
        while time.time() < deadline and spark.table(name).count() < 20:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table(name).collect()
    assert len(rows) >= 20
    assert all(r.latency_ms == 5 and r.event_time + r.latency_ms == r.processing_time for r in rows)


def test_state_has_one_partition_per_core(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(10).write.parquet(source)
    counts = replay.table_stream(spark, source, spark.range(1).schema).groupBy("id").count()
    before = spark.conf.get(sinks.SHUFFLE_PARTITIONS)
    sinks.run_to_end(sinks.unsaved_sink(counts, str(tmp_path / "checkpoint")))
    state = spark.read.format("state-metadata").load(str(tmp_path / "checkpoint")).first()
    assert state.numPartitions == spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(sinks.SHUFFLE_PARTITIONS) == before


def test_local_checkpoints_start_no_process_per_file(spark, sf001, tmp_path):
    stream = replay.table_stream(spark, f"{sf001}/sale_messages.parquet", schemas.MESSAGE)
    writer = sinks.unsaved_sink(stream, str(tmp_path), "append")
    # This manager starts none to rename a file, though still one to create it.
    writer.start = lambda: spark.conf.get(sinks.FILE_MANAGER, None)
    assert sinks.start(writer) == sinks.LOCAL_FILE_MANAGER
    assert spark.conf.get(sinks.FILE_MANAGER, None) is None
    with sinks.setting(spark, sinks.FILE_MANAGER, "of.the.Session"):
        assert sinks.start(writer) == "of.the.Session"


def test_local_checkpoints_hold_one_checksum_per_file(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(10).write.parquet(source)
    counts = replay.table_stream(spark, source, spark.range(1).schema).groupBy("id").count()
    sinks.run_to_end(sinks.unsaved_sink(counts, str(tmp_path / "checkpoint")))
    files = {p.name for p in (tmp_path / "checkpoint/state/0/0").iterdir()}
    assert {"1.delta", ".1.delta.crc"} <= files and not any(name.endswith(".crc.crc") for name in files)
    assert spark.conf.get(sinks.FILE_CHECKSUMS, None) is None


def test_state_in_rocksdb_commits_changes_only(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(10).write.parquet(source)
    distinct = replay.table_stream(spark, source, spark.range(1).schema).dropDuplicates(["id"])
    with rocksdb_state(spark):
        sinks.run_to_end(sinks.unsaved_sink(distinct, str(tmp_path / "checkpoint"), "append"))
    assert list((tmp_path / "checkpoint/state/0").glob("*/*.changelog"))


def test_staged_files_are_full(spark, tmp_path):
    rows = spark.range(10_000).withColumn("t", F.hash("id"))
    paths = replay.stage_in_order(rows, str(tmp_path / "staged"), "t", 100)
    counts = [spark.read.parquet(p).agg(F.count("t"), F.min("t"), F.max("t")).first() for p in paths[:12]]
    assert len(paths) <= 110 and all(c[0] <= 100 for c in counts)
    assert all(a[2] <= b[1] for a, b in zip(counts, counts[1:]))
    assert spark.read.parquet(*paths).count() == 10_000


def test_keyed_job_sets_rejects_aside_while_it_computes_windows(spark, sf001, tmp_path, monkeypatch):
    running, wait = [], sinks.await_progress

    def counted(query, *args, **kwargs):
        running.append(len(spark.streams.active))
        return wait(query, *args, **kwargs)

    monkeypatch.setattr(sinks, "await_progress", counted)
    work = str(tmp_path)
    out = streams.run_keyed_window_job(spark, streams.sales_stream(spark, sf001, work), work, console=False)
    assert max(running) == 2
    assert spark.read.parquet(out["rejects"]).count() == sales.quarantine_malformed_sales(spark, sf001).count() > 0
    assert spark.read.parquet(out["rows"]).count() == spark.read.text(out["lines"]).count() > 0


def test_queries_run_together_stop_if_one_fails(spark, sf001, tmp_path):
    stream = streams.sales_stream(spark, sf001, str(tmp_path), rows_per_batch=2000)
    broken = stream.select(F.raise_error(F.lit("made up for this test")).cast("string").alias("value"))
    with pytest.raises(Exception, match="made up for this test"):
        sinks.run_together(*(sinks.file_sink(df, "parquet", f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint")
                             for name, df in (("broken", broken), ("whole", stream))))
    assert not spark.streams.active
