"""Byte-level BPE as a deterministic automaton over tokens.

Its states are "the last token was t"; an arc t -> u exists when the merge rules
can leave t and u side by side. One path spells each word, and that path is the
word's BPE encoding. Building starts from bytes, where every arc exists, and
each merge rule (u, v) -> w adds a gadget:

* the arc u -> v goes, since the rule would have joined the two;
* w gets the arcs into u, as they are then, and the arcs out of v, as they were
  before the rule.

A gadget is stored as its pair and its number. A transition is looked up through
the gadgets once and then kept in a table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# From this character on, Unicode versions differ on what is a letter or number.
VERSIONED = 0x558
LATER = re.compile(f"[{chr(VERSIONED)}-\U0010ffff]")


def _members(category: str) -> str:
    """The characters of a Unicode category before ``VERSIONED``, for use in a set."""
    return "".join(c for c in map(chr, range(VERSIONED)) if unicodedata.category(c).startswith(category))


LETTER, NUMBER, SPACE = _members("L"), _members("N"), "\t-\r \x85\xa0"
# The pre-tokenizer's split into words, as byte-level BPE vocabularies define it.
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                   f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_WORDS = 500_000  # in each of two generations, so that frequent words stay
CACHED_ARCS = 2_000_000
SHORT = (3, 2, 1)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Compiled merge rules. ``specials`` are texts with an id of their own."""

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[bytes, bytes]],
                 specials: dict[str, int] | None = None):
        self.vocab, self.specials = vocab, specials or {}
        # Lengths of tokens by their first four bytes, longest first; shorter tokens follow.
        sizes: dict[bytes, set[int]] = {}
        for token in vocab:
            if len(token) > 3:
                sizes.setdefault(token[:4], set()).add(len(token))
        self.sizes = {start: (*sorted(found, reverse=True), *SHORT) for start, found in sizes.items()}
        self.gadgets: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for number, (u, v) in enumerate(merges):
            self._add_gadget(number, vocab[u], vocab[v], vocab[u + v])
        self.labels = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.specials.items()}

    def _add_gadget(self, number: int, u: int, v: int, w: int) -> None:
        if w in self.gadgets:
            raise ValueError("two merge rules make the same token")
        self.removed[u, v] = number
        self.gadgets[w] = (number, u, v)

    def has_arc(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a``."""
        rules = len(self.removed)  # how many rules the arc has to outlive
        while True:
            if self.removed.get((a, b), rules) < rules:
                return False
            made_a, _, end = self.gadgets.get(a, (-1, a, a))
            made_b, start, _ = self.gadgets.get(b, (-1, b, b))
            if made_a < 0 and made_b < 0:
                return True
            if made_b >= made_a:
                b, rules = start, made_b + 1
            else:
                a, rules = end, made_a


class Encoder(dict):
    """Packed token ids by word, filled as words are met."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton
        self.older: dict[str, bytes] = {}
        self.arcs: dict[int, bool] = {}
        special = sorted(automaton.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = array("i", self.walk(word.encode())).tobytes()
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def walk(self, word: bytes) -> list[int]:
        """The path that spells ``word``: longest arcs first, stepping back from
        dead ends. A position left once never needs a second visit, as only one
        path reaches it."""
        token_of, sizes, arcs = self.automaton.vocab.get, self.automaton.sizes.get, self.arcs
        if len(arcs) > CACHED_ARCS:
            arcs.clear()
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, size = 0, len(word)
        options = [iter(sizes(word[:4], SHORT))]
        while at < size:
            for length in options[-1]:
                end = at + length
                if end > size or end in dead or (token := token_of(word[at:end])) is None:
                    continue
                if path:
                    pair = path[-1] << 32 | token
                    if (follows := arcs.get(pair)) is None:
                        follows = arcs[pair] = self.automaton.has_arc(path[-1], token)
                    if not follows:
                        continue
                path.append(token)
                starts.append(at)
                options.append(iter(sizes(word[end:end + 4], SHORT)))
                at = end
                break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks single bytes")
                dead.add(at)
                options.pop()
                path.pop()
                at = starts.pop()
        return path

    def encode(self, text: str) -> bytes:
        if self.special is None or not self.special.search(text):
            return b"".join(map(self.__getitem__, split_words(text)))
        return b"".join(
            np.int32(self.automaton.specials[part]).tobytes() if i % 2
            else b"".join(map(self.__getitem__, split_words(part)))
            for i, part in enumerate(self.special.split(text)))


def split_words(text: str) -> list[str]:
    if text.isascii() or not LATER.search(text):
        return WORDS.findall(text)
    return [text[a:b] for _, (a, b) in _pre_tokenizer().pre_tokenize_str(text)]


@lru_cache(1)
def _pre_tokenizer():
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False)


def load_automaton(path: str) -> MergeAutomaton:
    """Compile a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    raw = lambda token: bytes(alphabet[c] for c in token)
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in specials}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return MergeAutomaton(vocab, [(raw(u), raw(v)) for u, v in merges], specials)


class BpeTokenizer:
    """Column functions that encode and decode with one vocabulary.

    The automaton is broadcast; its size follows the vocabulary, not the data.
    Null texts and null id lists stay null, and an empty text has no ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        shared = spark.sparkContext.broadcast(load_automaton(path))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return id_lists(texts, encoder_of(shared))

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            return spelled(lists, shared.value)

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def both(texts: pa.Array) -> pa.Array:
            ids = id_lists(texts, encoder_of(shared))
            return pa.StructArray.from_arrays([ids, spelled(ids, shared.value)], ["ids", "decoded"])

        self._encode, self._decode, self._both = encode, decode, both

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of ``ids`` and of the text ``decoded`` from them, for the cost of one
        encoding; ``decode(encode(text))`` beside ``encode(text)`` encodes twice."""
        return self._both(text)


def id_lists(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    """The token ids of each text."""
    ids = [None if t is None else encoder.encode(t) for t in texts.to_pylist()]
    ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(ends), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32)),
        mask=pa.array([x is None for x in ids], pa.bool_()))


def spelled(lists: pa.ListArray, automaton: MergeAutomaton) -> pa.Array:
    """The text that each list of token ids spells."""
    label = automaton.labels.__getitem__
    return pa.array([None if not x.is_valid else
                     b"".join(map(label, x.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace")
                     for x in lists], pa.string())


_encoders: dict[int, Encoder] = {}


def encoder_of(shared) -> Encoder:
    """This Python process's encoder for a broadcast automaton; it outlives a task."""
    automaton = shared.value
    if id(automaton) not in _encoders:
        _encoders.clear()
        _encoders[id(automaton)] = Encoder(automaton)
    return _encoders[id(automaton)]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with their token ids in ``ids`` and those decoded again in
    ``decoded``. A null text counts as empty; columns of these names are replaced."""
    both = BpeTokenizer(docs.sparkSession, path).encode_and_decode(F.coalesce("text", F.lit("")))
    encoded = docs.drop("ids", "decoded").withColumn("_coded", both)
    return encoded.select("*", "_coded.ids", "_coded.decoded").drop("_coded")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    return token_digests(read_table(spark, folder, "documents"), default_vocabulary())


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: token count and SHA-256 of ids and decoded text."""
    return encode_documents(docs.select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
