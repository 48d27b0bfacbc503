"""Keep filters from re-evaluating expensive computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-row generator.

    Catalyst pushes a filter on a computed column below the projection that
    computes it by substituting the expression, so a JSON parse used in a
    filter would run twice per row (once in the filter, once in the
    projection) and large parse expressions can outgrow generated-code limits.
    A filter on a generator's output cannot be pushed below the generator,
    so the columns are computed once, in one code-generated projection.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))
