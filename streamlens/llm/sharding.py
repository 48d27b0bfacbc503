"""Shards of near equal size by histogram sort.

Rows are ordered by a hash of their text, so that equal texts are neighbours. The
boundaries between shards are found first: the exact bytes below many candidate keys are
counted in one pass over the partitions, and the candidates around each target are
refined until one meets the tolerance. Then the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import numbered

SHARDS = 16
PROBES = 2048  # candidates per boundary and pass
TOLERANCE = 0.001  # of a shard's share of bytes
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
ROWS_PER_CELL, SIZE_PER_CELL = 50_000, 64_000_000


def bytes_below(rows: DataFrame, probes: list[int]) -> list[int]:
    """The exact sum of ``size`` over all rows with ``key`` below each of the sorted ``probes``."""
    bounds = np.array(probes, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            np.add.at(sums, np.searchsorted(bounds, batch.column(0).to_numpy(), "right"), batch.column(1).to_numpy())
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bin", "size"])

    parts = rows.select("key", "size").mapInArrow(run, "bin long, size long").groupBy("bin").agg(F.sum("size")).collect()
    sums = np.zeros(len(bounds) + 1, np.int64)
    for place, size in parts:
        sums[place] = size
    return np.cumsum(sums)[:-1].tolist()


def boundaries(rows: DataFrame, targets: list[int], tolerance: float) -> list[tuple[int, int, int, int]]:
    """For each target, the neighbouring keys ``low`` and ``high`` it lies between or the one
    that meets the tolerance (then both), each with the bytes below it."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    spans = [(LOWEST, 0, HIGHEST, total) for _ in targets]
    while True:
        probes = sorted({low + (high - low) * i // PROBES for low, _, high, _ in spans if high - low > 1
                         for i in range(1, PROBES)} - {s[0] for s in spans})
        if not probes:
            return spans
        below = [*zip(probes, bytes_below(rows, probes))]
        for n, (target, (low, under, high, over)) in enumerate(zip(targets, spans)):
            if high - low <= 1:
                continue
            seen = [(low, under), *((k, b) for k, b in below if low < k < high), (high, over)]
            near = min(seen, key=lambda s: abs(s[1] - target))
            if abs(near[1] - target) <= tolerance:
                spans[n] = (*near, *near)
            else:
                spans[n] = (*max(s for s in seen if s[1] <= target), *min(s for s in seen if s[1] > target or s[0] == high))


def splitters(rows: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Lowest ``key`` and, among equal keys, lowest ``tie`` of each shard but the first."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets, tolerance = [total * i // shards for i in range(1, shards)], TOLERANCE * total / shards
    out: list[tuple[int, int]] = []
    heavy: dict[int, list[tuple[int, int]]] = {}
    for n, (target, (low, under, high, over)) in enumerate(zip(targets, boundaries(rows, targets, tolerance))):
        key, below = min((low, under), (high, over), key=lambda s: abs(s[1] - target))
        out.append((key, LOWEST))
        if abs(below - target) > tolerance:
            heavy.setdefault(low, []).append((n, target - under))
    groups = rows.where(F.col("key").isin([*heavy])).groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    split = groups.where((F.col("n") > 1) & (F.col("size") > total / shards)).collect() if heavy else []
    for key, parts in ((r.key, heavy[r.key]) for r in split):  # copies that no shard can take whole
        ties = rows.where(F.col("key") == key).select(F.col("tie").alias("key"), "size")
        for (n, target), (low, under, high, over) in zip(parts, boundaries(ties, [t for _, t in parts], tolerance)):
            out[n] = key, min((low, under), (high, over), key=lambda s: abs(s[1] - target))[0]
    return sorted(out)


def sharded(docs: DataFrame, size: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, a gapless number from 0 in it.

    Equal texts share a shard, unless together they exceed a shard's equal part of ``size``; then
    they are split. So sums of ``size`` differ from that part by about a thousandth or
    the largest group or row near a boundary. Nulls count as a text of their own; repeated rows are rows like others. Columns of these names are replaced.
    """
    rows = numbered(docs.withColumns({"size": size, "_key": F.xxhash64("text")}), "shards")
    rows = rows.withColumn("_tie", F.xxhash64("_row"))
    found = splitters(rows.select(F.col("_key").alias("key"), F.col("_tie").alias("tie"), "size"), shards)
    shard = sum((((F.col("_key") > key) | (F.col("_key") == key) & (F.col("_tie") >= tie)).cast("int")
                 for key, tie in found), F.lit(0))
    # A shard is numbered in cells, each by one task, behind the rows of the cells before.
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    cells = F.lit(1 + max(n_rows // ROWS_PER_CELL, total // SIZE_PER_CELL) // shards)
    rows = rows.withColumn("shard", shard).withColumn("_cell", F.pmod("_tie", cells))
    before = F.expr("sum(count) over (partition by shard order by _cell) - count")
    starts = rows.groupBy("shard", "_cell").count().select("shard", "_cell", before.alias("_start"))
    place = F.expr("row_number() over (partition by shard, _cell order by _row) - 1")
    return (rows.withColumn("_place", place).join(starts, ["shard", "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_key", "_row", "_tie", "_cell", "_start", "_place"))


def write_shards(docs: DataFrame, size: Column, path: str, shards: int = SHARDS) -> None:
    """Write the sharded rows to ``path``, a folder per shard."""
    sharded(docs, size, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, by bytes of text plus one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    placed = sharded(docs, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
