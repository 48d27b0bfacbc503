"""Output sinks for streaming queries and the Kafka publisher.

File sinks (Parquet, JSON lines, text) are exactly-once with a checkpoint:
each batch commits to the sink's metadata log, so a restart neither loses
nor repeats rows. The memory sink holds a complete-mode result on the
driver and suits small results only.
"""

from __future__ import annotations

import contextlib
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Producer settings of the feeds: 64 KiB batches, 5 ms linger, lz4
# compression and a 64 MiB buffer.
PRODUCER_SETTINGS = {
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "lz4",
    "kafka.buffer.memory": "67108864",
}


FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
FILE_CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def with_checkpoint(writer: DataStreamWriter, folder: str) -> DataStreamWriter:
    """``writer`` with its checkpoint in ``folder``, which ``start`` then knows."""
    writer = writer.option("checkpointLocation", folder)
    writer.checkpoint_folder = folder
    return writer


def file_sink(df: DataFrame, fmt: str, path: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """Append-only file sink (``parquet``, ``json`` or ``text``) with a checkpoint."""
    return with_checkpoint(df.writeStream.format(fmt).option("path", path).outputMode(mode), checkpoint)


def memory_sink(df: DataFrame, name: str, checkpoint: str, mode: str = "complete") -> DataStreamWriter:
    """Driver-side table ``name`` holding the latest result; small results only."""
    return with_checkpoint(df.writeStream.format("memory").queryName(name).outputMode(mode), checkpoint)


def unsaved_sink(df: DataFrame, checkpoint: str, mode: str = "complete") -> DataStreamWriter:
    """A sink that discards what it gets, for aggregates that are read with ``state_rows``."""
    return with_checkpoint(df.writeStream.format("noop").outputMode(mode), checkpoint)


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups and aggregates that a query has in its checkpoint, as of its last batch.

    The executors read them from the state store, so a complete result of any size
    needs no table on the driver. Columns are the query's keys, then ``sum`` and ``count`` as far
    as it has them.
    """
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")


def console_sink(df: DataFrame, checkpoint: str, mode: str = "complete", label: str | None = None,
                 rows: int = (1 << 31) - 1) -> DataStreamWriter:
    """Print each trigger's result in full and untruncated, optionally under
    a label column."""
    if label is not None:
        df = df.select(F.lit(label).alias("label"), "*")
    return with_checkpoint(df.writeStream.format("console").option("truncate", "false").option("numRows", rows)
                           .outputMode(mode), checkpoint)


def kafka_sink_options(servers: str, topic: str, checkpoint: str | None = None) -> dict:
    """Options of a Kafka sink publishing unkeyed messages to ``topic``."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_SETTINGS}
    if checkpoint:
        opts["checkpointLocation"] = checkpoint
    return opts


def publishable(df: DataFrame, value: str = "value") -> DataFrame:
    """``key`` (always null: messages are unkeyed) and ``value`` as bytes."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Publish a batch DataFrame from the executors to a Kafka topic.

    Each executor sends its own partitions; the driver only plans the job.
    Kafka delivery is at-least-once, so a failed and rerun job may leave
    repeats but loses no message.
    """
    (publishable(df, value).write.format("kafka")
        .options(**kafka_sink_options(servers, topic)).save())


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Queries started inside run with ``key`` set to ``value``; the session's own value is then restored."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with its state in one partition per core, or fewer if the session has
    fewer shuffle partitions.

    Every batch opens and commits each partition of the state, even without rows for it, so
    more partitions than cores only add to the time and the task reports of a batch. A query
    that is started again keeps the number of its checkpoint.

    A checkpoint in a local or mounted folder is written through Hadoop's ``FileSystem``, unless
    the session names a file manager: Spark's usual one starts several processes for every file
    there, and takes about four times as long. Hadoop keeps a checksum of each file in such a folder,
    so Spark's own, in a second file for each, are left out unless the session asks for them.
    """
    spark = SparkSession.active()
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    with contextlib.ExitStack() as settings:
        settings.enter_context(setting(spark, SHUFFLE_PARTITIONS, str(partitions)))
        folder = getattr(writer, "checkpoint_folder", None)
        if folder and spark.conf.get(FILE_MANAGER, None) is None and _is_local(spark, folder):
            settings.enter_context(setting(spark, FILE_MANAGER, LOCAL_FILE_MANAGER))
            if spark.conf.get(FILE_CHECKSUMS, None) is None:
                settings.enter_context(setting(spark, FILE_CHECKSUMS, "false"))
        return writer.start()


def _is_local(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def run_to_end(writer: DataStreamWriter, poll_s: float = 0.2, on_reports: Callable[[list[dict]], None] | None = None):
    """Start ``writer`` with an ``availableNow`` trigger and wait until it
    has read all input; return the query and its progress reports."""
    query = start(writer.trigger(availableNow=True))
    return query, await_progress(query, poll_s, on_reports=on_reports)


def run_together(*writers: DataStreamWriter) -> None:
    """Run ``writers`` side by side until each has read all input; if one fails, the others are stopped.

    A micro-batch spends much of its time on planning and commits, in which the cores are free
    for the other queries.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(start(writer.trigger(availableNow=True)))
        for query in queries:
            await_progress(query)
    finally:
        for query in queries:
            query.stop()


def await_progress(query, poll_s: float = 0.2, stop_when_idle: bool = False, deadline_s: float | None = None,
                   on_reports: Callable[[list[dict]], None] | None = None):
    """Wait for ``query`` to end, collecting every progress report.

    Reports are polled from ``recentProgress`` and kept once per batch. ``on_reports`` gets
    new ones while the query is still running, for example to log them.
    With ``stop_when_idle`` the query is stopped once all available input is
    processed (for processing-time triggers that never end by themselves).
    """
    seen: dict = {}
    start = time.time()

    def collect():
        new = {(p.get("runId"), p.get("batchId"), p.get("timestamp")): p for p in query.recentProgress}
        new = {key: p for key, p in new.items() if key not in seen}
        seen.update(new)
        if new and on_reports is not None:
            on_reports(list(new.values()))

    if stop_when_idle:
        # Spark keeps only the latest reports, so they are read while the query works.
        work = threading.Thread(target=query.processAllAvailable, daemon=True)
        work.start()
        while work.is_alive():
            collect()
            work.join(poll_s)
        collect()
        query.stop()
    else:
        while not query.awaitTermination(poll_s):
            collect()
            if deadline_s is not None and time.time() - start > deadline_s:
                query.stop()
                break
    collect()
    if query.exception() is not None:
        raise query.exception()
    return sorted(seen.values(), key=lambda p: (p.get("timestamp") or "", p.get("batchId") or 0))
