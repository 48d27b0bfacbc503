"""Verdicts on URLs: rules by host and path, and boosted trees for the rest.

The trees see only the URL's form: lengths, depth, digits, entropy, parameters, and how
often its host's suffix is blocked. They learn from the URLs that a rule decides, or
from any labelled ones. Everything here is DataFrame code.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Verdict, host and path of each rule; a rule holds for subdomains and longer paths.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FEATURES = ("length", "host_length", "host_parts", "depth", "digits", "hyphens", "entropy", "parameters", "suffix_blocked")
MAX_SUFFIXES = 10_000  # most frequent suffixes with a statistic of their own
PRIOR_WEIGHT = 10  # URLs that the overall share of blocked ones counts for in each suffix


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` and ``path``; both are empty for a null or a text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return urls.withColumn("host", F.translate(part(1), ascii_uppercase, ascii_lowercase)).withColumn("path", part(2))


def with_rule(urls: DataFrame) -> DataFrame:
    """``urls`` with the longest fitting ``rule`` and its ``ruled`` verdict, null if none fits."""
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
    longest = sorted(RULES, key=lambda rule: -len(rule[1] + rule[2]))
    pick = lambda value: F.coalesce(*(F.when(fits(host, path), F.lit(value(v, host, path))) for v, host, path in longest))
    return urls.withColumn("rule", pick(lambda v, host, path: host + path)).withColumn("ruled", pick(lambda v, *_: v))


def share(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def entropy(text: str) -> Column:
    """Bits per character."""
    size = F.length(text)
    count = lambda c: (size - F.length(F.replace(F.col(text), c))) / size
    return F.coalesce(-F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s + F.when(
        c != "", count(c) * F.log2(count(c))).otherwise(0.0)), F.lit(0.0))


def suffix() -> Column:
    return F.substring_index("host", ".", -1)


def with_features(urls: DataFrame, suffixes: DataFrame, overall: float) -> DataFrame:
    """``urls`` with a struct ``_of`` of ``FEATURES``. A suffix that is not in the small table
    ``suffixes`` has the ``overall`` share of blocked URLs."""
    text = urls.withColumn("_url", F.coalesce("url", F.lit(""))).withColumn("_suffix", suffix())
    values = (F.length("_url"), F.length("host"), F.regexp_count("host", F.lit(r"\.")), F.regexp_count("path", F.lit("/[^/]")),
              share("_url", "[0-9]"), share("_url", "-"), entropy("_url"), F.regexp_count("_url", F.lit("[?&][^=&#]+=")),
              F.coalesce("_share", F.lit(overall)))
    return (text.join(F.broadcast(suffixes), "_suffix", "left")
            .withColumn("_of", F.struct(*(v.alias(name) for v, name in zip(values, FEATURES)))).drop("_url", "_suffix", "_share"))


def judged(urls: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 4) -> DataFrame:
    """``urls`` with ``blocked``, learned from ``labelled`` (``url``, ``host``, ``path``, ``label`` 0 or 1).

    Without a labelled URL nothing is blocked. Both tables have ``host`` and ``path``. Repeated
    rows are judged alike and each kept, long URLs are read whole, and other columns stay as
    they are, but for one named ``blocked``.
    """
    urls = urls.drop("blocked")
    overall = labelled.agg(F.avg("label")).first()[0]
    if overall is None:
        return urls.withColumn("blocked", F.lit(False))
    # Bounded, so that each task has the table and no suffix gathers its URLs in one.
    suffixes = (labelled.groupBy(suffix().alias("_suffix")).agg(F.sum("label").alias("_blocked"), F.count("label").alias("_n"))
                .orderBy(F.desc("_n"), "_suffix").limit(MAX_SUFFIXES)
                .select("_suffix", ((F.col("_blocked") + PRIOR_WEIGHT * overall) / (F.col("_n") + PRIOR_WEIGHT)).alias("_share")))
    vector = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    vectors = lambda rows: vector.transform(with_features(rows, suffixes, overall).withColumns(
        {f"_{name}": F.col("_of")[name] for name in FEATURES}))
    trainer = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=trees,
                            maxDepth=depth, seed=1).setRawPredictionCol("_raw").setProbabilityCol("_odds")
    scored = trainer.fit(vectors(labelled).select("_features", "label")).transform(vectors(urls))
    return scored.select(*urls.columns, (F.col("_blocked") == 1).alias("blocked"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = with_rule(with_parts(read_table(spark, folder, "pages").select("page_id", "url")))
    labelled = pages.where("ruled is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged(pages, labelled).select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
