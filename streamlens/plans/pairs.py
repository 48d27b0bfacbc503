"""Batch jobs over the keyed integer pairs (table ``pair_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import windows as win
from ..sources.tables import read_table


def pair_window_sum_batch(spark: SparkSession, folder: str, length_s: int = 5) -> DataFrame:
    """Sum of values per key and window of emit time, as one batch."""
    pairs = read_table(spark, folder, "pair_records")
    return win.keyed_sum(pairs, ("key",), "emitted_at", "value", length_s)
