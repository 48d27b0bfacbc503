"""SentencePiece BPE encoding by longest matches and backtracking.

Merging pieces of a text by score leaves one sequence of pieces, and it is the only one
in which every two neighbours, merged again on their own, come back unchanged. So the
encoder looks for that sequence instead of merging the text:

* an Aho-Corasick automaton gives the longest piece that starts at each character;
* a piece is taken if merging it again with the one before leaves both as they are,
  else the next shorter piece is tried;
* where none fits, the piece before is given up, and a bit marks the position as failed.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from array import array
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bpe import id_lists

SPACE = "▁"  # stands for a space within pieces
CACHED_CHUNKS = 300_000  # in each of two generations, so that frequent chunks stay
CACHED_PAIRS = 500_000
# Each byte that is no UTF-8 becomes one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, scores and special ids of a SentencePiece BPE model file.

    Raises ``ValueError`` for models that normalise text or have no byte pieces.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as f:
            spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        kinds = spec.SentencePiece
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte pieces and unchanged text are supported")
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.labels: list[bytes] = []
        self.controls: set[int] = set()
        self.spaced: set[int] = set()  # pieces that start with a space
        self.end = -1
        for number, piece in enumerate(spec.pieces):
            label = piece.piece.replace(SPACE, " ").encode()
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = number, piece.score
                if piece.piece.startswith(SPACE):
                    self.spaced.add(number)
            elif piece.type == kinds.BYTE:
                byte = int(piece.piece[1:-1], 16)
                self.byte_ids[byte], label = number, bytes([byte])
            elif piece.type == kinds.CONTROL:
                self.controls.add(number)
                label = b""
                if piece.piece == spec.trainer_spec.eos_piece:
                    self.end = number
            elif piece.type == kinds.UNKNOWN:
                label = spec.trainer_spec.unk_surface.encode()
            else:
                raise ValueError(f"piece {piece.piece!r} is of an unsupported kind")
            self.labels.append(label)
        if {c for piece in self.ids for c in piece} - self.ids.keys():
            raise ValueError("a piece holds a character that is no piece itself")

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell, without the space that encoding puts in front."""
        runs = [list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join(b"".join(map(self.labels.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        return text[1:] if runs and runs[0][0] in self.spaced else text


class PieceEncoder(dict):
    """Packed piece ids by chunk of text, filled as chunks are met.

    A text is cut where no piece can reach across: in front of spaces, if no piece has
    a space behind another character, and around characters that no longer piece holds.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.end = array("i", [model.end]).tobytes()
        self.longest = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1:
                self.longest.add_word(piece, (len(piece) - 1, piece))
        self.longest.make_automaton()
        self.shorter = {piece: self._next_shorter(piece) for piece in model.ids}
        joined = "".join(map(re.escape, sorted({c for piece in model.ids if len(piece) > 1 for c in piece} - {SPACE})))
        spaced_inside = any(SPACE in piece.lstrip(SPACE) for piece in model.ids)
        self.chunks = re.compile(f"[{joined}{SPACE}]+|." if spaced_inside else f"{SPACE}*[{joined}]+|{SPACE}+|.", re.DOTALL)

    def _next_shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` starts with, itself left out."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.model.ids), None)

    def __missing__(self, chunk: str) -> bytes:
        packed = self.older.get(chunk)
        if packed is None:
            ids = self.model.ids
            if len(chunk) > 1:
                packed = array("i", map(ids.__getitem__, self.walk(chunk))).tobytes()
            else:
                known = ids.get(chunk)
                packed = array("i", [self.model.byte_ids[b] for b in chunk.encode()] if known is None else [known]).tobytes()
        if len(self) >= CACHED_CHUNKS:
            self.older = dict(self)
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = packed
        return packed

    def merged(self, text: str) -> list[str]:
        """``text`` merged by score: the best pair first, the leftmost of equals."""
        parts, score, none = list(text), self.model.scores.get, -math.inf
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            for i in range(max(at - 1, 0), min(at + 1, len(gains))):
                gains[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoded text."""
        fits = self.pairs.get((left, right))
        if fits is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            fits = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return fits

    def walk(self, chunk: str) -> list[str]:
        """The pieces of a chunk whose characters are all pieces."""
        longest = list(chunk)
        for last, (back, piece) in self.longest.iter(chunk):
            longest[last - back] = piece
        failed = bytearray(len(chunk) // 8 + 1)
        path: list[str] = []
        at, piece = 0, longest[0]
        while at < len(chunk):
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not path or self.compatible(path[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= len(piece)
                piece = self.shorter[piece]
            else:
                path.append(piece)
                at = end
                piece = longest[at] if at < len(chunk) else None
        return path

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``, with the end id behind them."""
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join(map(self.__getitem__, chunks)) + self.end


_encoders: dict[int, PieceEncoder] = {}


def encoder_of(shared) -> PieceEncoder:
    """This Python process's encoder for a broadcast model; it outlives a task."""
    model = shared.value
    if id(model) not in _encoders:
        _encoders.clear()
        _encoders[id(model)] = PieceEncoder(model)
    return _encoders[id(model)]


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids``, an end id last, and the
    text decoded from them in ``decoded``.

    A null text counts as empty, and an empty text has only the end id. Texts of any
    length are read whole; columns named ``ids`` or ``decoded`` are replaced. The model
    is broadcast; its size follows the vocabulary, not the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(path))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        ids = id_lists(texts, encoder_of(shared))
        # Id lists become Python numbers one text at a time, as those of a batch need much memory.
        lists = (x.values.to_numpy().tolist() for x in ids)
        decoded = pa.array(map(shared.value.decode, lists), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = docs.drop("ids", "decoded").withColumn("_coded", coded(F.coalesce("text", F.lit(""))))
    return encoded.select("*", "_coded.ids", "_coded.decoded").drop("_coded")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_digests(read_table(spark, folder, "documents"), default_model())


def piece_digests(docs: DataFrame, path: str) -> DataFrame:
    """One row per row of ``docs``: the number of ids, end id included, and SHA-256 of
    the ids and of the decoded text."""
    return encode_pieces(docs.select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
