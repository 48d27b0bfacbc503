"""Near duplicates by SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits are linked, and linked documents form a group.
Of ``radius + n`` blocks of bits, two linked fingerprints share at least ``n`` whole, so
each shard holds the fingerprints that share such blocks. A BK-tree over a shard keys
each child by its distance to the parent, and a search follows only the edges within
the radius. A tree and its queries meet in one task; shards that would outgrow a task
are cut into chunks, and each pair of chunks gets a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .staging import numbered, staged

SHINGLE, RADIUS = 4, 4
SHARD = 200  # fingerprints that a shard should have, if they were spread evenly
MAX_TREE = 20_000  # fingerprints in one tree


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:].tolist() or [len(joined)]
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], np.uint64)
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for part in np.array_split(hashes, 1 + len(hashes) // 100_000))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The 64-bit fingerprint of each text, as a signed long."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return run(text)


class BkTree:
    """Distinct fingerprints, each below a parent under their distance."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.group = list(range(len(values)))
        self.whole = [False] * len(values)  # subtrees known to lie in one group
        for i in range(1, len(values)):
            at = 0
            while (below := self.children[at].setdefault((values[i] ^ values[at]).bit_count(), i)) != i:
                at = below

    def find(self, i: int) -> int:
        group = self.group
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def link(self, radius: int) -> None:
        """Join the groups of all values within ``radius`` bits of each other. Subtrees
        wholly in the group of the value at hand are passed by."""
        values, children, find = self.values, self.children, self.find
        for i, value in enumerate(values):
            own, stack = find(i), [0]
            while stack:
                at = stack.pop()
                distance = (value ^ values[at]).bit_count()
                below = children[at]
                if distance <= radius and (other := find(at)) != own:
                    self.group[max(own, other)] = own = min(own, other)
                if self.whole[at] and find(at) == own:
                    continue
                if find(at) == own and all(self.whole[c] and find(c) == own for c in below.values()):
                    self.whole[at] = True
                    continue
                stack += [c for d, c in below.items() if distance - radius <= d <= distance + radius]


def linked(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Each value that has a neighbour, with the first value of its group."""
    tree = BkTree([v & 0xFFFFFFFFFFFFFFFF for v in values])
    tree.link(radius)
    return [(values[i], values[root]) for i in range(len(values)) if (root := tree.find(i)) != i]


def masks(count: int, radius: int) -> list[int]:
    """Masks of shared blocks, with enough bits to spread ``count`` fingerprints."""
    for blocks in range(radius + 1, 2 * radius + 1):
        edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        if count >> (64 // blocks * (blocks - radius)) < SHARD:
            break
    return [sum(c) for c in combinations(parts, blocks - radius)]


def links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect the distinct ``value``s within ``radius`` bits: a link from each
    member of a shard's group to one of them, not one per pair."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(values.count(), radius)]
    keys = F.array(*(F.struct(F.lit(n).alias("mask"), F.col("value").bitwiseAND(F.lit(m)).alias("bits"))
                     for n, m in enumerate(signed)))
    shards = values.select("value", F.inline(keys))
    large = staged(shards.groupBy("mask", "bits").count().where(F.col("count") > MAX_TREE), "large-shards")
    chunks = F.coalesce(F.ceil(2 * F.col("count") / MAX_TREE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("chunks")).cast("int")
    shards = (shards.join(large, ["mask", "bits"], "left").withColumn("chunks", chunks)
              .select("value", "mask", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
              .select("mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value"))
    tree = ["mask", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[:4]):
            members = [row[4] for row in members]
            if len(members) > 1:
                found += linked(members, radius)
            if len(found) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return shards.repartition(*tree).sortWithinPartitions(*tree).mapInArrow(run, "a long, b long")


def groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``prints`` (``doc_id``, ``fingerprint`` and more) with their group: ``root``, one of
    its fingerprints, and ``component_id``, its smallest doc_id, null if it has none."""
    values = staged(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(links(values.select("value"), radius))
    rooted = values.join(roots, values["value"] == roots["node"], "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(least, "root").select(F.col("value").alias("fingerprint"), "root", "component_id")
    return prints.join(found, "fingerprint")


def deduplicated(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and
    of repeated ids the first row. A null or empty text has fingerprint zero."""
    rows = numbered(docs.withColumn("_print", fingerprints("text", shingle)), "simhash")
    found = groups(rows.select("_row", "doc_id", F.col("_print").alias("fingerprint")), radius)
    kept = found.groupBy("root").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").drop("_row", "_print")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    prints = staged(docs.select("doc_id", fingerprints("text").alias("fingerprint")), "simhash")
    return groups(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
