"""Repeated passages across documents, found by sliding sentence spans.

From every sentence on, and back from every sentence, the shortest run of whole sentences with
``MIN_WORDS`` words is hashed; one long sentence is enough. So the runs inside a repeated passage
cover it from its first sentence to its last. Equal runs meet in one join over the whole corpus.
The first run in order of document and place stays; sentences that any later one covers are removed.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from ..sources.tables import read_table
from .rows import row_key
from .staging import staged

MIN_WORDS = 25  # shorter runs, such as licence lines, repeat in texts that share nothing else
# Blanks are those of str.split, and go to the sentence before them, or to the first. So each
# sentence has a word, and no two runs at one place of a text are equal.
SENTENCE = regex.compile(r"[\s\x1c-\x1f]*+[^.!?\n]*+(?:[.!?]+|\n|$)[\s\x1c-\x1f]*")


def sentences(text: str) -> list[str]:
    """The text cut behind sentence marks and line ends; joined, the parts give it back."""
    return [s for s in SENTENCE.findall(text) if s]


def run_ends(sizes: list[int]) -> list[int]:
    """The sentence behind the run from each sentence on, given their numbers of words;
    0 where too little text is left."""
    out, end, words = [], 0, 0
    for size in sizes:
        while end < len(sizes) and words < MIN_WORDS:
            words += sizes[end]
            end += 1
        out.append(end if words >= MIN_WORDS else 0)
        words -= size
    return out


def run_bounds(sizes: list[int]) -> list[tuple[int, int]]:
    """The first sentence of each run and the one behind its last: the shortest runs that
    begin with each sentence, and the shortest that end with each."""
    n = len(sizes)
    ahead = {(start, end) for start, end in enumerate(run_ends(sizes)) if end}
    back = {(n - end, n - start) for start, end in enumerate(run_ends(sizes[::-1])) if end}
    return sorted(ahead | back)


def run_hashes(text: str | None) -> list[tuple[int, int, int]]:
    """The bounds of each run and a hash of its words."""
    parts = [s.lower().split() for s in sentences(text or "")]
    joined = [" ".join(p).encode() for p in parts]
    places = list(accumulate((len(j) + 1 for j in joined), initial=0))
    whole = b" ".join(joined)
    return [(start, end, xxhash.xxh64_intdigest(whole[places[start]:places[end] - 1]) - (1 << 63))
            for start, end in run_bounds([len(p) for p in parts])]


@F.arrow_udf(ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("hash", LongType())))
def runs(texts: pa.Array) -> pa.Array:
    found = [run_hashes(t.as_py()) for t in texts]
    fields = [pa.array((run[i] for each in found for run in each), kind)
              for i, kind in enumerate((pa.int32(), pa.int32(), pa.int64()))]
    return pa.ListArray.from_arrays(pa.array(accumulate(map(len, found), initial=0), pa.int32()),
                                    pa.StructArray.from_arrays(fields, ["start", "end", "hash"]))


@F.arrow_udf(StringType())
def without_runs(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    def cut(text: str, repeated: list[dict[str, int]]) -> str:
        covered = {k for run in repeated for k in range(run["start"], run["end"])}
        return "".join(s for i, s in enumerate(sentences(text)) if i not in covered)

    return pa.array((cut(t.as_py(), b.as_py()) for t, b in zip(texts, bounds)), pa.string())


def repeats(docs: DataFrame) -> DataFrame:
    """Documents that repeat a passage of an earlier one, or of their own: ``_row``,
    the ``bounds`` of repeated runs and the documents that keep them (``kept_in``).

    Rows that are equal in id and text are one document. Null texts repeat nothing.
    """
    spans = staged(docs.select(row_key().alias("_row"), "doc_id", F.inline(runs("text"))), "spans")
    place = F.struct("doc_id", "_row", "start")
    first = spans.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = spans.join(first.select("hash", "first"), "hash").where(place != F.col("first"))
    return later.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("bounds"),
                                     F.sort_array(F.collect_set("first.doc_id")).alias("kept_in"))


def trimmed(docs: DataFrame) -> DataFrame:
    """The documents that lose sentences, with the rest of their ``text``, the ``starts`` of
    the removed runs, counted in sentences, and the documents that keep these (``kept_in``)."""
    found = repeats(docs)
    found = found.withColumnRenamed("bounds", "_bounds").withColumn("starts", F.array_distinct("_bounds.start"))
    changed = docs.drop("starts", "kept_in").withColumn("_key", row_key()).join(found, F.col("_key") == found["_row"])
    return changed.withColumn("text", without_runs("text", "_bounds")).drop("_key", "_row", "_bounds")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a passage that an earlier one holds, and what is left of it."""
    return trimmed(read_table(spark, folder, "documents").select("doc_id", "text"))
