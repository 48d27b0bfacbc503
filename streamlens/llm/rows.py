"""Column expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Names a document by its id and text, so that repeated and null ids do no harm.
    Rows that are equal in both are one document."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in the one column of ``keys``."""
    column = keys.columns[0]
    return docs.join(keys, row_key() == keys[column], "left_anti")
