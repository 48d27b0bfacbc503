"""Document quality from distribution divergence.

Two histograms of a document, of its character classes and of its language's most
common words, are compared with those of the whole corpus in that language by
Jensen-Shannon distance. Texts too short for a stable histogram are not judged by it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ..sources.tables import read_table
from .staging import staged

# Common words of each language that is judged.
COMMON_WORDS = {
    "de": "als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu",
    "en": "a and are as at be by for from had have he in is it of on or that the this to was were with you",
    "es": "al como con de del el en es esta la las lo los más no para pero por que se su un una y",
    "fr": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
}
# Classes of bytes: small letters, capitals, digits, white space, sentence marks,
# other ASCII characters, and first bytes of longer characters.
CLASSES = ("small", "capital", "digit", "space", "sentence", "symbol", "wide")
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances (0 to 1) that a document may have, and the fewest characters and
# words for which each is trusted.
MAX_CLASS_DISTANCE, MIN_CHARS = 0.25, 200
MAX_WORD_DISTANCE, MIN_JUDGED_WORDS = 0.28, 100


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("symbol"), np.uint8)
    for name, members in (("small", range(97, 123)), ("capital", range(65, 91)), ("digit", range(48, 58)),
                          ("space", SPACE), ("sentence", b".,;:!?'\"()-"), ("wide", range(192, 256))):
        table[list(members)] = CLASSES.index(name)
    table[128:192] = len(CLASSES)  # later bytes of a character
    return table


CLASS_OF_BYTE = _class_table()
WORD_PLACES = {lang: {w.encode(): i for i, w in enumerate(words.split())} for lang, words in COMMON_WORDS.items()}
WORD_BINS = 1 + max(map(len, WORD_PLACES.values()))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = pa.struct([(n, pa.int64()) for n in COUNTS] + [
    ("classes", pa.list_(pa.int64())), ("common", pa.list_(pa.int64()))])
MEASURES_TYPE = StructType([StructField(n, LongType()) for n in COUNTS] + [
    StructField("classes", ArrayType(LongType())), StructField("common", ArrayType(LongType()))])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    total, covered = 0, 0  # words before `covered` are counted already
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: str | None, lang: str | None) -> dict:
    """Counts and histograms of one text; a null text has no words."""
    raw = (text or "").encode()
    words = raw.split()  # splits bytes at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    common = np.zeros(WORD_BINS, np.int64)
    places = WORD_PLACES.get(lang)
    if places:
        found = Counter(filter(places.__contains__, raw.lower().split()))
        for word, n in found.items():
            common[places[word]] = n
        common[-1] = len(words) - common.sum()
    classes = np.bincount(CLASS_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=len(CLASSES) + 1)
    return {
        "n_words": len(words),
        "word_chars": int(len(raw) - classes[-1] - classes[CLASSES.index("space")]),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "classes": classes[:-1], "common": common,
    }


@F.arrow_udf(MEASURES_TYPE)
def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
    return pa.array((measure(t.as_py(), s.as_py()) for t, s in zip(texts, langs)), MEASURES)


@F.arrow_udf(DoubleType())
def distance(counts: pa.Array, references: pa.Array) -> pa.Array:
    """Jensen-Shannon distance, base 2, between histograms of equal length; 0 if
    either is null or empty."""
    out = np.zeros(len(counts))
    both = np.asarray(pc.and_(counts.is_valid(), references.is_valid()))
    if both.any():
        share = []
        for histograms in (counts, references):
            h = np.stack(histograms.filter(pa.array(both)).to_numpy(zero_copy_only=False)).astype(float)
            share.append(h / np.maximum(h.sum(axis=1, keepdims=True), 1))
        p, q = share
        middle = np.where(p + q > 0, (p + q) / 2, 1)
        parts = sum(x * np.log2(np.where(x > 0, x / middle, 1)) for x in share)
        filled = (p.sum(axis=1) > 0) & (q.sum(axis=1) > 0)
        out[both] = np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0)) * filled
    return pa.array(out)


def language_references(measures: DataFrame) -> DataFrame:
    """Summed histograms of all documents that pass the base rules, per language."""
    sums = lambda name, size: F.array(*(F.sum(F.col(name)[i]) for i in range(size)))
    return (measures.where(~F.col("base_failed") & F.col("_lang").isin(*COMMON_WORDS)).groupBy("_lang")
            .agg(sums("classes", len(CLASSES)).alias("ref_classes"), sums("common", WORD_BINS).alias("ref_common")))


def judge(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, distances and verdict of each row of ``docs``, beside ``keys``.

    ``kept`` is false if the text has under 50 words or repeats over half of them, or
    if a histogram lies too far from its language's. A document in a null or
    unlisted language has distance 0. A null or empty text is not kept.
    """
    found = docs.select(*keys, F.col("lang").alias("_lang"), measured("text", "lang").alias("_m"))
    found = staged(found.select(*keys, "_lang", "_m.*"), "quality")
    found = found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # One row per listed language, whatever the corpus holds.
    judged = found.join(F.broadcast(language_references(found)), "_lang", "left")
    judged = judged.withColumn("class_distance", distance("classes", "ref_classes"))
    judged = judged.withColumn("word_distance", distance("common", "ref_common"))
    odd = ((F.col("word_chars") >= MIN_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
           | (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.select(*keys, *COUNTS, "base_failed", (~F.col("base_failed") & ~odd).alias("kept"),
                         "class_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return judge(read_table(spark, folder, "documents"), ["doc_id"])
