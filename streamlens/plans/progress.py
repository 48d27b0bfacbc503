"""Reports over stored streaming progress (table ``progress_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import progress as prog
from ..session import fresh_dir
from ..sources.tables import read_table

PROGRESS = "progress_lines"


def progress_metrics_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One flattened row per distinct stored batch report."""
    return prog.flatten_progress(read_table(spark, folder, PROGRESS))


def progress_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and run: batches, rows and rates."""
    return prog.rate_summary(progress_metrics_flatten(spark, folder))


def append_progress_json(records: DataFrame, target: str) -> None:
    """Append nine-field progress records as JSON lines under ``target``;
    earlier content is kept."""
    records.select(*prog.NINE_FIELDS).write.mode("append").json(target)


def progress_json_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the flattened records to a JSON-lines folder and read it back."""
    target = target or fresh_dir(spark, "progress-json")
    append_progress_json(progress_metrics_flatten(spark, folder), target)
    return spark.read.schema(schemas.PROGRESS_RECORD).json(target)
