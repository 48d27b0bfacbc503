"""Stored tables: one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

TABLE_SCHEMAS = {
    "sale_messages": schemas.MESSAGE,
    "sensor_messages": schemas.MESSAGE,
    "pair_records": schemas.PAIR,
    "window_log_lines": schemas.LOG_LINE,
    "progress_lines": schemas.LOG_LINE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
