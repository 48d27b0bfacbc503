"""Replaying stored tables as file streams.

A file stream reads new files in modification-time order, up to
``maxFilesPerTrigger`` per micro-batch. ``stage_in_order`` writes a table as
files of at most ``rows_per_file`` rows, range-partitioned on an order column,
and stamps the files' modification times in that order, so replaying them one
file per batch delivers the rows in order with a hard cap per batch. Each range
fills many files, of which only the last may be partly empty, as every
batch costs time however few rows it has.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = re.compile(r"part-(\d+)-.*?(?:-c(\d+))?\.")
FILES_PER_RANGE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly inside ``folder``, by name; none if it does not exist."""
    p, fs = _fs(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside ``folder``, in part order."""
    p, fs = _fs(spark, folder)
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            m = _PART.match(name)
            order = (int(m.group(1)), int(m.group(2) or 0)) if m else (1 << 30, 0)
            names.append((order, status.getPath().toString()))
    return [path for _, path in sorted(names)]


def stage_in_order(df: DataFrame, folder: str, order_by: str, rows_per_file: int,
                   files: int | None = None, base_mtime_ms: int = 1_000_000_000_000) -> list[str]:
    """Write ``df`` under ``folder`` as Parquet files of at most
    ``rows_per_file`` rows in ``order_by`` order; return the file paths.

    ``files`` is the number of range partitions (default: one for each
    ``FILES_PER_RANGE`` files that the rows fill, but one per core if there are files for it). Equal keys stay in one partition, so a
    later file never holds a key smaller than an earlier one. Files already
    in ``folder`` are kept; new files are stamped from ``base_mtime_ms`` on,
    so a later call with a larger base appends a later slice of the stream.
    """
    spark = df.sparkSession
    if files is None:
        n = df.count()
        full = -(-n // rows_per_file)
        files = max(1, -(-full // FILES_PER_RANGE), min(full, spark.sparkContext.defaultParallelism))
    before = set(data_files(spark, folder)) if _exists(spark, folder) else set()
    (df.repartitionByRange(files, F.col(order_by)).sortWithinPartitions(order_by)
       .write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder))
    paths = [p for p in data_files(spark, folder) if p not in before]
    for i, path in enumerate(paths):
        p, fs = _fs(spark, path)
        fs.setTimes(p, base_mtime_ms + i * 1000, -1)
    return paths


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """A stored Parquet table (a file or a folder of files) as a file stream."""
    p, fs = _fs(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
