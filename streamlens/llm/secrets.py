"""Secrets in texts, found through a trigram inverted index.

Each rule's regular expression yields a Boolean query: alternatives, each a set of
trigrams that any match must contain. The index lists the documents that hold a
trigram of these queries. A rule is run on the documents where the posting lists of
one alternative intersect; a rule without such trigrams is run on every document.
Everything here is DataFrame code.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import row_key
from .staging import staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of a match of ``pattern`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Formats of keys that services and tools hand out.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES
MAX_LITERALS = 64
MAX_BROADCAST_ROWS = 500_000  # candidate documents, at most 100 bytes each


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams, in small letters, of each alternative of ``pattern``; one of the
    sets is wholly in every match. Empty if an alternative has no trigram."""
    known, runs = _literals(parser.parse(pattern))
    sets = [frozenset(run[i:i + 3].lower() for run in [*done, text] for i in range(len(run) - 2))
            for done, text in ((r, k) for k, r in zip(known, runs))]
    return [] if not all(sets) else list(dict.fromkeys(sets))


def _literals(tree) -> tuple[list[str], list[tuple[str, ...]]]:
    """Per alternative: the text it ends with so far, and the closed texts before it."""
    ends, closed = [""], [()]
    for op, arg in tree:
        if op is kinds.LITERAL:
            ends = [e + chr(arg) for e in ends]
            continue
        inner = {kinds.SUBPATTERN: lambda: [arg[-1]], kinds.BRANCH: lambda: arg[1],
                 kinds.MAX_REPEAT: lambda: [[], arg[2]] if arg[:2] == (0, 1) else []}.get(op, lambda: [])()
        options = [(e, c) for branch in inner for e, c in zip(*_literals(branch))]
        if op is kinds.IN and all(kind is kinds.LITERAL for kind, _ in arg):
            options = [(chr(c), ()) for _, c in arg]
        if not options or len(options) * len(ends) > MAX_LITERALS:
            ends, closed = [""] * len(ends), [(*c, e) for e, c in zip(ends, closed)]
            continue
        pairs = [(e + o, c) if not oc else (o, (*c, e + oc[0], *oc[1:]))
                 for e, c in zip(ends, closed) for o, oc in options]
        ends, closed = [p[0] for p in pairs], [p[1] for p in pairs]
    return ends, closed


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row (``trigram``, ``_row``) for each document that holds one of ``trigrams``."""
    # The generator has the text put into small letters once, not once per trigram.
    texts = docs.select(row_key().alias("_row"), F.explode(F.array(F.lower("text"))).alias("small"))
    held = F.array(*(F.when(F.contains("small", F.lit(t)), F.lit(t)) for t in trigrams))
    return texts.select("_row", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``_row`` and the ``rules`` to run there, for documents in which all posting
    lists of one of a rule's alternatives meet."""
    wanted = [(rule.kind, i, len(query), t) for rule in rules
              for i, query in enumerate(trigram_query(rule.pattern)) for t in query]
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, alternative int, size int, trigram string")
    index = postings(docs, sorted({t for *_, t in wanted}))
    met = (index.join(F.broadcast(queries), "trigram").groupBy("_row", "kind", "alternative", "size")
           .agg(F.count_distinct("trigram").alias("met")).where("met = size"))
    return met.groupBy("_row").agg(F.collect_set("kind").alias("_kinds"))


def spans_of(rule: Rule, rank: int, text: str = "text") -> Column:
    """Spans of ``rule`` in a text, leftmost first, without overlaps: structs of start,
    rank, end and kind, in characters with the end excluded."""
    found = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                          F.transform(found(0), F.length).alias("size"),
                          F.transform(found(rule.group), F.length).alias("own"))
    kind = "struct<start:int,rank:int,end:int,kind:string>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(piece["own"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(f"array<{kind}>").alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
    return F.when(F.rlike(text, F.lit(rule.pattern)), F.aggregate(pieces, start, add, lambda s: s["spans"])
                  ).otherwise(F.array().cast(f"array<{kind}>"))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the ``secrets`` of each text, sorted by start and then by rule.

    A null text has none. A column ``secrets`` of the input is replaced.
    """
    found = staged(candidates(docs, rules), "secret-candidates")
    if found.count() <= MAX_BROADCAST_ROWS:
        found = F.broadcast(found)
    joined = docs.drop("secrets").join(found, row_key() == found["_row"], "left")
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    each = [F.when(F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True),
                   spans_of(rule, rank)).otherwise(nothing) for rank, rule in enumerate(rules)]
    spans = F.coalesce(F.array_sort(F.concat(*each)), nothing)
    return joined.withColumn("secrets", spans).drop("_row", "_kinds")


def redacted(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``mark`` in place of each secret; overlapping ones share a mark."""
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        free = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(free, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    found = scan(docs, rules)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda rule: F.filter("secrets", lambda s: s["kind"] == rule.kind)
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *(F.size(of(r)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
