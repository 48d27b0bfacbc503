"""Streaming operators that keep state of their own per key.

Both keep it in RocksDB, beside the query's checkpoint; start their queries inside
``rocksdb_state``.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.timecols import epoch_ms, ms_timestamp, window_floor
from .sinks import setting

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_COUNTS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the settings are then restored.

    A batch commits only its changes to the state, not a copy of the files, and rows are
    written without looking first whether they are new, which only served to count them.
    """
    with setting(spark, PROVIDER, ROCKSDB), setting(spark, ROCKSDB_CHANGELOG, "true"), \
            setting(spark, ROCKSDB_COUNTS, "false"):
        yield


# User functions on windows ---------------------------------------------------------

class WindowRows:
    """The rows of one key and window, as pandas frames. They are read from the state, one
    frame at a time, each time the object is iterated."""

    def __init__(self, chunks):
        self.chunks = chunks

    def __iter__(self) -> Iterator[pd.DataFrame]:
        for (chunk,) in self.chunks.get():
            yield pa.ipc.open_stream(chunk).read_pandas()


class WindowFunction(StatefulProcessor):
    """Collects each window's rows and hands them to a function when the window closes."""

    def __init__(self, function: Callable[[tuple, WindowRows], Iterable[pd.DataFrame]], columns: list[str],
                 result: list[str], length_ms: int):
        self.function, self.columns, self.result, self.length_ms = function, columns, result, length_ms

    def init(self, handle):
        self.handle = handle
        self.chunks = handle.getListState("chunks", "chunk binary")

    def handleInputRows(self, key, rows, timerValues):
        for frame in rows:
            batch = pa.RecordBatch.from_pandas(frame[self.columns], preserve_index=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            self.chunks.appendValue((sink.getvalue().to_pybytes(),))
        # The watermark reaches the window's end when a later window has begun.
        self.handle.registerTimer(key[-1] + self.length_ms - 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        for frame in self.function(key, WindowRows(self.chunks)):
            keys = pd.DataFrame({i: pd.Series([value] * len(frame), dtype=object) for i, value in enumerate(key)})
            joined = pd.concat([keys, frame[self.result].reset_index(drop=True)], axis=1)
            yield joined.set_axis([f"_{i}" for i in range(len(joined.columns))], axis=1)
        self.chunks.clear()

    def close(self):
        pass


def apply_to_closed_windows(df: DataFrame, function: Callable[[tuple, WindowRows], Iterable[pd.DataFrame]], schema: str,
                            keys: Sequence[str] = ("region",), clock: str = "read_at", length_s: int = 5) -> DataFrame:
    """Streaming twin of ``operators.windows.window_apply``: call ``function(key, rows)`` once
    for each key and window, when the window closes.

    ``key`` is the tuple ``(*keys, window_start_ms)``. ``rows`` has all columns of ``df`` but the
    keys and the clock, in pandas frames, and may be iterated more than once; so a window need
    not fit in memory. The function yields frames of ``schema``, or nothing; keys and window
    bounds are put in front. A window closes when a row of a later one has been read, as in
    ``streaming.windows``, and rows that come after that are dropped.
    """
    fields = StructType.fromDDL(schema).fields
    columns = [c for c in df.columns if c not in (*keys, clock)]
    start = window_floor(epoch_ms(F.col(clock)), length_s * 1000)
    rows = df.select(*keys, *columns, start.alias("_start"),
                     ms_timestamp(start + length_s * 1000).alias("_closes"))
    result = [*(df.schema[k] for k in keys), StructField("_start", LongType()), *fields]
    output = StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(result)])
    processor = WindowFunction(function, columns, [f.name for f in fields], length_s * 1000)
    called = (rows.withWatermark("_closes", f"{length_s} seconds").groupBy(*keys, "_start")
              .transformWithStateInPandas(processor, output, "Append", "EventTime"))
    started = F.col(f"_{len(keys)}")
    return called.select(
        *(F.col(f"_{i}").alias(k) for i, k in enumerate(keys)), ms_timestamp(started).alias("window_start"),
        ms_timestamp(started + length_s * 1000).alias("window_end"),
        *(F.col(f"_{len(keys) + 1 + i}").alias(f.name) for i, f in enumerate(fields)))


def slower_than_percentile(percentile: int = 99, latency: str = "latency") -> Callable:
    """A function for ``apply_to_closed_windows``: the rows slower than the window's exact lower-rank
    percentile, with that percentile in ``p{percentile}_ms``."""
    def slow(key: tuple, rows: WindowRows) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for frame in rows:
            counts = counts.add(frame[latency].value_counts(), fill_value=0)
        counts = counts.sort_index().astype("int64").cumsum()
        if len(counts):
            limit = int(counts.index[np.searchsorted(counts, percentile * (int(counts.iloc[-1]) - 1) // 100, "right")])
            for frame in rows:
                yield frame[frame[latency] > limit].assign(**{f"p{percentile}_ms": limit})
    return slow


# Records read again --------------------------------------------------------------------

OFFSETS = 4096  # offsets of a topic partition that share one bit set


class FirstReads(StatefulProcessor):
    """Passes on the first read of each offset in a block of them."""

    def init(self, handle):
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows, timerValues):
        first = None
        for frame in rows:
            both = frame if first is None else pd.concat([first, frame])
            first = both.sort_values("read_us").drop_duplicates("offset")
        stored = self.seen.get()
        seen = np.unpackbits(np.frombuffer(stored[0], np.uint8)) if stored else np.zeros(OFFSETS, np.uint8)
        places = (first["offset"] % OFFSETS).to_numpy()
        new = seen[places] == 0
        if new.any():
            seen[places] = 1
            self.seen.update((np.packbits(seen).tobytes(),))
            yield first[new].drop(columns=["read_us", "block"])

    def close(self):
        pass


def first_reads(df: DataFrame, clock: str = "read_at") -> DataFrame:
    """The stream ``df`` with one row per ``topic``, ``partition`` and ``offset``: the earliest by
    ``clock`` of the batch in which the offset first appears.

    ``df`` has no nulls in number columns and no timestamps but the clock, which is left out.
    The state is one bit per offset, in blocks, so it stays small and one busy partition is
    still shared by many tasks.
    """
    kept = [c for c in df.columns if c != clock]
    rows = df.select(*kept, F.unix_micros(clock).alias("read_us"), F.floor(F.col("offset") / OFFSETS).alias("block"))
    schema = StructType([df.schema[c] for c in kept])
    return rows.groupBy("topic", "partition", "block").transformWithStateInPandas(FirstReads(), schema, "Append", "None")
