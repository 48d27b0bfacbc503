"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix between its units (a word with the white
space before it), and the middle goes to the end, behind marks. No task joins a text for
that: each part travels as pieces of some units, keyed by document and by its position in
the output. Partitioned by document and sorted by position, the pieces stream into the new
text or into its digest. The marks also tell where each piece stood in the old text, and
one more sort inside the same partitions restores that.

Null texts are empty. Repeated rows and null ids are documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .streamed import map_rows

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # where each part stood in the old text
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PIECE_UNITS = 1024
END = 1 << 62  # position of the row that closes a document and holds its figures

FIGURES = "doc_id long, n long, prefix_chars long, middle_chars long"
PIECES = f"_row long, position long, form string, piece binary, {FIGURES}"
NO_FIGURES = (None, None, None, None)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers of 32 bits that depend only on a document's id and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: behind each word, and behind white space at its end."""
    data = np.frombuffer(text, np.uint8)
    word = (data != 32) & ((data < 9) | (data > 13))
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def cut(row: int, doc_id: int | None, text: bytes, draw: list[int], rate: int, spm_rate: int) -> Iterator[tuple]:
    """The pieces of one document's output, as rows of ``PIECES``."""
    bounds = np.concatenate(([0], unit_ends(text)))
    n = len(bounds) - 1
    form, parts, figures = "plain", [(None, 0, n)], (None, None)
    if text and draw[2] % 100 < rate and not any(mark in text for mark in PLACES):
        form = "spm" if draw[3] % 100 < spm_rate else "psm"
        first, second = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
        spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, n)}
        parts = [(mark, *spans[mark]) for mark in ORDERS[form]]
        figures = characters(text[:bounds[first]]), characters(text[bounds[first]:bounds[second]])
    position = 0
    for mark, start, stop in parts:
        if mark:
            yield row, position, form, mark, *NO_FIGURES
            position += 1
        for at in range(start, stop, PIECE_UNITS):
            yield row, position, form, text[bounds[at]:bounds[min(at + PIECE_UNITS, stop)]], *NO_FIGURES
            position += 1
    yield row, END, form, b"", doc_id, n, *figures


def output_pieces(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """The pieces of each document's output, partitioned by document and sorted by position.

    ``rate`` percent of the texts are cut, and ``spm_rate`` percent of these put the suffix
    first. The rest stay plain, as do empty texts and texts that hold one of the marks.
    """
    texts = docs.select(F.monotonically_increasing_id(), "doc_id", F.coalesce("text", F.lit("")).cast("binary"),
                        *draws(F.col("doc_id"), seed))
    pieces = map_rows(texts, lambda rows: (piece for row, doc_id, text, *draw in rows
                                           for piece in cut(row, doc_id, text, draw, rate, spm_rate)), PIECES)
    return pieces.repartition("_row").sortWithinPartitions("_row", "position")


def infilled(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """The training texts: ``doc_id``, ``form`` and the new ``text`` of each document."""
    def join(rows):
        held = []
        for _, position, form, piece, doc_id, *_ in rows:
            held.append(piece)
            if position == END:
                yield doc_id, form, b"".join(held).decode()
                held.clear()

    return map_rows(output_pieces(docs, seed, rate, spm_rate), join, "doc_id long, form string, text string")


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """``output_pieces`` in the order of the old text, without the marks.

    Only the output and its form are used. The row that closes a document gets the
    output's SHA-256 as its piece. All rows stay in their partitions.
    """
    def place(rows):
        digest, part = hashlib.sha256(), 0
        for row, position, form, piece, *figures in rows:
            if position == END:
                yield row, END, form, digest.digest(), *figures
                digest, part = hashlib.sha256(), 0
                continue
            digest.update(piece)
            if form != "plain" and piece in PLACES:
                part = PLACES[piece]
            else:
                yield row, part << 40 | position, form, piece, *figures

    return map_rows(pieces, place, PIECES).sortWithinPartitions("_row", "position")


def infill_digests(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """One row per document: number of units, form, lengths of prefix and middle, and the
    SHA-256 of the output and of the text restored from it."""
    def summarise(rows):
        digest = hashlib.sha256()
        for _, position, form, piece, doc_id, n, prefix_chars, middle_chars in rows:
            if position == END:
                yield doc_id, n, form, prefix_chars, middle_chars, piece.hex(), digest.hexdigest()
                digest = hashlib.sha256()
            else:
                digest.update(piece)

    return map_rows(restored_pieces(output_pieces(docs, seed, rate, spm_rate)), summarise,
                    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                    "output_sha256 string, restored_sha256 string")


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle output and restored text, as digests."""
    return infill_digests(read_table(spark, folder, "documents"))
