"""Fill-in-the-middle texts against a plain loop over texts made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from streamlens.llm import infill

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def texts():
    rng = random.Random(2)
    parts = ["a", "word", " ", "  ", "\n", "\t", "é", "中", "😀", " ", "\x1c", ".", " the", "P>", "<"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
    return [None, "", " ", "x", "x", "holds <M> a mark", "many words " * 50_000, *made]


def expected(doc_id, text):
    """Units, form, lengths, output and parts, as the definition states them."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    numbered = list(enumerate(texts()))
    return [*numbered, numbered[-1], (None, "no id"), (None, None)]


def test_digests_equal_a_plain_loop(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("n", "form", "piece")})
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for doc_id, text in rows:
        *figures, output = expected(doc_id, text or "")
        wanted.append((doc_id, *figures, sha(output), sha(text or "")))
    found = [tuple(r) for r in infill.infill_digests(docs).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert {r[2] for r in found} == {"plain", "spm", "psm"}


def test_texts_equal_a_plain_loop(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in infill.infilled(docs).collect()]
    wanted = [(d, e[1], e[4]) for d, t in rows for e in [expected(d, t or "")]]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill.infill_digests(docs).count() == infill.infilled(docs).count() == 0
