"""Token totals kept up to date by signed changes.

A batch of changes is summed once by source, language and tokenizer, and only these sums
are stored. Totals are the sum of all committed batches, so nothing is ever counted
again. A batch has a name, and a batch that is sent twice counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from .bpe import BpeTokenizer, default_vocabulary

KEYS = ("source", "lang", "tokenizer")
COMMIT = "batch string, attempt string"
DELTA = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"


class TokenRollup:
    """Totals stored under ``path``, a folder that the whole cluster can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.deltas, self.commits = spark, f"{path}/deltas", f"{path}/commits"
        for folder, schema in ((self.deltas, DELTA), (self.commits, COMMIT)):
            spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def committed(self) -> DataFrame:
        """The attempt that counts for each batch, also if two writers committed one."""
        return self.spark.read.schema(COMMIT).parquet(self.commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; false if it was committed before.

        A change has ``action`` (insert, delete or revise), the keys, ``tokens``, and for a
        revision ``former_tokens``. Null keys form groups of their own, null counts are 0,
        and other actions change nothing. The sums count from the commit row on, which is
        written last: a job lost before that leaves nothing that counts.
        """
        if not self.committed().where(F.col("batch") == batch).isEmpty():
            return False
        sign = F.when(F.col("action") == "insert", 1).when(F.col("action") == "delete", -1).otherwise(0)
        number = lambda name: F.coalesce(F.col(name), F.lit(0))
        tokens = F.when(F.col("action") == "revise", number("tokens") - number("former_tokens")).otherwise(sign * number("tokens"))
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(tokens).alias("tokens"))
        sums.select(F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens").write.mode("append").parquet(self.deltas)
        self.spark.createDataFrame([(batch, attempt)], COMMIT).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups at zero are left out."""
        stored = self.spark.read.schema(DELTA).parquet(self.deltas)
        return (stored.join(self.committed(), "attempt").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))


def insertions(docs: DataFrame, vocabulary: str, name: str) -> DataFrame:
    """An insert for each document, with its exact token count; a null text has none."""
    ids = BpeTokenizer(docs.sparkSession, vocabulary).encode(F.coalesce("text", F.lit("")))
    return docs.select(F.lit("insert").alias("action"), "source", "lang", F.lit(name).alias("tokenizer"),
                       F.size(ids).cast("long").alias("tokens"), F.lit(0).cast("long").alias("former_tokens"))


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals after all documents have been added as one batch."""
    rollup = TokenRollup(spark, fresh_dir(spark, "token-totals"))
    rollup.apply("documents", insertions(read_table(spark, folder, "documents"), default_vocabulary(), "byte_bpe_50k"))
    return rollup.totals()
