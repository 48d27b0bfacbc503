"""Benchmark passages in a corpus, found by spaced-seed hashing.

A seed is a fixed mask over neighbouring words: the words it selects are hashed, the
others are ignored and may differ. Documents and benchmark items meet where a hash is
equal; the words around each hit are then compared one by one. Everything here is
DataFrame code.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.once import evaluate_once
from ..sources.tables import read_table
from .rows import row_key, without

# Word positions that each seed selects. Of 15 aligned words, any 12 that agree hold
# one of these seeds whole, so no overlap of that size is missed.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4))
# The same for items of fewer than ``SHORT`` words, in which a change or two can break each
# longer seed: what agrees of them holds one of these whole.
SHORT, SHORT_SEEDS = 12, ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SPAN = 1 + max(max(seed) for seed in SEEDS)
WINDOW, SIMILARITY = 15, 0.8
# Benchmark words whose hashes are broadcast at once; a larger benchmark takes more passes.
BLOCK_WORDS = 500_000


def words(text: str = "text") -> Column:
    """The text's runs of letters and digits, in small letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def seeded(table: DataFrame, seeds: tuple[tuple[int, ...], ...]) -> DataFrame:
    """A row for each place and seed of ``table``: its columns, ``at`` and ``hash``.
    ``table`` has ``words``; of places past its end, the words are null and left out."""
    shifted = F.arrays_zip(*(F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}")
                             for i in range(SPAN)))
    places = table.select("*", F.posexplode(shifted).alias("at", "w"))
    hashes = [F.when(F.col(f"w.w{seed[-1]}").isNotNull(),
                     F.xxhash64(F.lit(sum(1 << i for i in seed)), *(f"w.w{i}" for i in seed))) for seed in seeds]
    return places.withColumn("hash", F.explode(F.array(*hashes))).where("hash is not null").drop("w")


def repeats_last() -> Column:
    """Whether every seed also hits one word earlier, in the same alignment."""
    place = lambda side, at, i: F.get(side, F.col(at) - 1 + i)
    return F.coalesce(reduce(Column.__and__, (
        place("words", "at", i) == place("item", "item_at", i) for i in range(SPAN))), F.lit(False))


def beside_item(hits: DataFrame, keys: list[str]) -> DataFrame:
    """``hits`` with only those of the text's words that lie beside the item's, in ``own``, and
    ``shift``, the place in ``own`` of the item's first word.

    Spark holds all hits of a text at once, so none of them may carry the whole text.
    """
    shift = F.col("at") - F.col("item_at")
    before = F.least(shift, F.lit(0))
    own = F.slice("words", shift - before + 1, F.size("item") + before)
    return evaluate_once(hits.select(*keys, "item_id", "item", own.alias("own"), before.alias("shift")))


def agreement(own: str, other: str, shift: Column) -> tuple[Column, Column]:
    """The largest share of equal words in a window of the aligned texts: a window
    has ``WINDOW`` words, or all of ``other`` if that is shorter."""
    size = F.least(F.size(other), F.lit(WINDOW))
    equal = F.transform(other, lambda w, i: (F.get(own, i + shift) == w).cast("int"))
    sums = F.transform(F.sequence(F.lit(1), F.size(other) - size + 1), lambda i: F.aggregate(
        F.slice("_equal", i, size), F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))))
    return equal, F.array_max(sums) / size


def leaks(docs: DataFrame, benchmark: DataFrame, keys: list[str]) -> DataFrame:
    """The benchmark items that each row of ``docs`` holds: ``keys`` of the row, ``item_id``
    and ``agreement``, the best share of equal words in a window of 15 (0.8 or more).

    Null texts, and items of under five words, hold and match nothing. Equal rows give
    equal results once.
    """
    items = benchmark.select("item_id", words().alias("item")).where(F.size("item") >= len(SEEDS[0])).distinct()
    total, least = items.agg(F.sum(F.size("item")), F.min(F.size("item"))).first()
    blocks = math.ceil((total or 0) / BLOCK_WORDS) or 1
    used = SEEDS + SHORT_SEEDS if (least or SHORT) < SHORT else SEEDS
    texts = docs.select(*keys, words().alias("words"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)
        named = part.withColumn("name", F.xxhash64("item_id", "item"))
        own, short = named.select("name", F.col("item").alias("words")), F.size("words") < SHORT
        seeds = (seeded(own.where(~short), SEEDS).unionByName(seeded(own.where(short), SHORT_SEEDS))
                 .select("name", "hash", F.col("at").alias("item_at")))
        hits = (seeded(texts, used).join(F.broadcast(seeds), "hash").join(F.broadcast(named), "name")
                .where(~repeats_last()))
        equal, share = agreement("own", "item", F.col("shift"))
        good = beside_item(hits, keys).withColumn("_equal", equal).withColumn("agreement", share).where(F.col("agreement") >= SIMILARITY)
        good = good.select(*keys, "item_id", "agreement")
        found = good if found is None else found.unionByName(good)
    return found.groupBy(*keys, "item_id").agg(F.max("agreement").alias("agreement"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    keyed = docs.select(row_key().alias("_row"), "text")
    return without(docs, leaks(keyed, benchmark, ["_row"]).select("_row").distinct())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it holds."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
