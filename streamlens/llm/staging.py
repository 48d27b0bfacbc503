"""Intermediate tables kept in the cluster's shared folder.

A staged table cuts lineage: an executor that is lost later costs a re-read, not
a recomputation, and what depends on row numbers stays the same on every retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str, name: str = "_row") -> DataFrame:
    """``df`` staged with a unique number per row, so that repeated and null ids
    still name single rows."""
    return staged(df.withColumn(name, F.monotonically_increasing_id()), label)
