"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach (``node``, ``root``).

    ``edges`` has two columns of one type. Rounds of two steps hang every node below
    the smallest in sight, first the larger neighbours, then the smaller ones, until
    nothing moves; there are about as many rounds as the largest component's size
    has digits in base 2. Each round is staged, so a lost executor costs one round.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        now = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        moved = now.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = staged(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
