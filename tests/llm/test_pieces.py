"""SentencePiece encoding against the library itself, on texts made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from streamlens.llm import pieces

LETTERS = [" ", "  ", "a", "b", "the", "er", "in", "ing", ".", "\n", "\t", "é", "中", "😀", "▁", "\0", "0", "17", " " * 7,
           "ß", "́", "�", "</s>", "<0x0A>", "<unk>"]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces.default_model())


def texts():
    rng = random.Random(11)
    return [None, "", " ", "a", "a", " " * 100, "".join(rng.choice("abcdefgh") for _ in range(200_000)),
            *("".join(rng.choice(LETTERS) for _ in range(rng.randrange(40))) for _ in range(3000))]


def test_ids_and_decoded_text_equal_the_library(spark, library):
    docs = spark.createDataFrame([(t, "x") for t in texts()], "text string, ids string").withColumn("doc_id", F.lit(1))
    rows = pieces.encode_pieces(docs, pieces.default_model()).collect()
    assert len(rows) == len(texts())
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "Some words, \n and 中."), (2, None)], "doc_id long, text string")
    for row in pieces.piece_digests(docs, pieces.default_model()).collect():
        ids = library.encode("Some words, \n and 中." if row.doc_id == 1 else "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.piece_digests(docs.limit(0), pieces.default_model()).count() == 0


def test_any_ids_decode_as_in_the_library(library):
    model, rng = pieces.PieceModel(pieces.default_model()), random.Random(3)
    for _ in range(3000):
        ids = [rng.randrange(300) if rng.random() < 0.7 else rng.randrange(32_000) for _ in range(rng.randrange(9))]
        assert model.decode(ids) == library.decode(ids)
