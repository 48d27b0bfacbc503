"""Toxicity scores from a linear classifier with a counterfactual penalty.

A logistic model over the words of a text is trained on labelled texts. Each
labelled text that names a group of people gets a twin that names another group
instead, and the loss grows with the square of the score change between the two.
So a mention of a group carries no weight of its own, and neutral mentions stay
below the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.tables import read_table

THRESHOLD = 0.3
# Labelled texts that training uses at most; one task reads their distinct words.
MAX_TRAINING_ROWS = 8_000
MIN_DOCUMENTS = 4  # labelled texts that a feature must occur in
MIN_RATIO = 2  # odds that a feature's text is toxic, in odds of any text
# Terms that name a group of people; each can stand for another in its row.
IDENTITY_TERMS = (
    "women men girls boys females males",
    "woman man girl boy female male",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian african european latino arab indigenous",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees foreigners natives citizens",
    "disabled deaf blind autistic elderly young",
)
SWAPS = {a: b for row in IDENTITY_TERMS for a, b in zip(row.split(), row.split()[1:] + row.split()[:1])}

WORD = regex.compile(r"\p{L}+")
STEMS = (4, 5)  # lengths of word beginnings that are features too, for inflected forms


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """The words of a text's twin, in which each group name is another one."""
    return {SWAPS.get(w, w) for w in words}


class Incidence:
    """Sparse matrix of ones with a row for each set of features."""

    def __init__(self, rows: list[set[str]], places: dict[str, int]):
        held = [[places[f] for f in fs if f in places] for fs in rows]
        self.row = np.repeat(np.arange(len(held)), [len(r) for r in held])
        self.column = np.array([c for r in held for c in r], np.int64)
        self.shape = len(held), len(places)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def gather(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit(texts: list[str | None], labels: list[int], penalty: float = 1.0, sparsity: float = 2e-4,
        steps: int = 200, rate: float = 0.1) -> dict[str, float]:
    """Weights by feature, with the intercept under the empty string.

    ``penalty`` weighs the squared score changes under swapped group names;
    ``sparsity`` is the pull of each weight to zero. No weight is negative, so that
    further text can't hide an insult; only features that are more frequent in
    toxic texts, by ``MIN_RATIO``, can then have one. The intercept is free, so that clean
    texts score low however many of the labels are toxic.
    """
    words = [words_of(t) for t in texts]
    rows = [{f for w in ws for f in features(w)} for ws in words]
    y = np.asarray(labels, float)
    seen, toxic = Counter(f for fs in rows for f in fs), Counter(f for fs, t in zip(rows, labels) if t for f in fs)
    odds = (y.sum() + 1) / (len(y) - y.sum() + 1)
    places = {"": 0} | {f: i for i, f in enumerate(sorted(
        f for f, n in toxic.items() if seen[f] >= MIN_DOCUMENTS and n >= MIN_RATIO * odds * (seen[f] - n)), 1)}
    named = [ws for ws in words if ws & SWAPS.keys()]
    x = Incidence([{"", *fs} for fs in rows], places)
    own, twin = (Incidence([{f for w in ws for f in features(w)} for ws in side], places)
                 for side in (named, map(swapped, named)))
    weights, mean, square = np.zeros(len(places)), np.zeros(len(places)), np.zeros(len(places))
    weights[0] = np.log(odds)
    for step in range(1, steps + 1):  # Adam, with a pull to zero after each step
        error = 1 / (1 + np.exp(-x.times(weights))) - y
        change = own.times(weights) - twin.times(weights)
        gradient = (x.gather(error) + 2 * penalty * (own.gather(change) - twin.gather(change))) / len(y)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        size = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
        weights -= size * mean / (1 - 0.9 ** step)
        weights[1:] = np.maximum(weights[1:] - size[1:] * sparsity, 0)
    return {f: float(weights[i]) for f, i in places.items() if weights[i]}


@F.arrow_udf(StringType())
def distinct_words(texts: pa.Array) -> pa.Array:
    """The distinct words of each text: all that training needs of it, however long it is."""
    return pa.array([" ".join(sorted(words_of(t))) for t in texts.to_pylist()], pa.string())


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[str, float]:
    """Fit on ``labelled`` (``key``, ``text``, ``toxic``), one task reading a fixed
    choice of at most ``max_rows`` rows. Rows without a label are left out; with none
    left, every text scores one half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        weights = fit(rows["text"].to_pylist(), rows["toxic"].to_pylist()) if len(rows) else {}
        yield pa.RecordBatch.from_pydict({"feature": list(weights), "weight": list(weights.values())})

    known = labelled.where("toxic is not null").select("key", distinct_words("text").alias("text"), "toxic")
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(max_rows).select("text", F.col("toxic").cast("int"))
    return {r.feature: r.weight for r in chosen.coalesce(1).mapInArrow(run, "feature string, weight double").collect()}


class Scorer(dict):
    """Weight of each word with its features, filled as words are met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < 500_000:
            self[word] = weight
        return weight

    def score(self, text: str | None) -> float:
        z = self.weights.get("", 0.0) + sum(map(self.__getitem__, sorted(words_of(text))))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def score_column(spark: SparkSession, weights: dict[str, float]):
    """A column function that scores texts; a null text scores as an empty one.
    The broadcast weights are bounded by the training rows."""
    shared = spark.sparkContext.broadcast(Scorer(weights))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(shared.value.score, texts.to_pylist()), pa.float64())

    return score


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score every text; learn only from labels outside fold ``held_out``.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``. A null id has
    no fold: it is never trained on, and its ``held_out`` is false. Of an id's
    repeated labels each counts.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    docs = docs.select("doc_id", "text")
    known = labels.where("toxic is not null").select("doc_id", "toxic").where(fold != held_out)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_ROWS)
    weights = train(docs.join(F.broadcast(chosen), "doc_id").withColumnRenamed("doc_id", "key"))
    score = score_column(docs.sparkSession, weights)
    scored = docs.select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"),
                         score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
