"""Text decoding and Unicode helpers as JVM-side column expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and float() see it: Unicode White_Space
# plus the four ASCII information separators U+001C to U+001F.
SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD.

    Null stays null and empty bytes give the empty string. Valid input maps
    to exactly the same characters, so re-encoding gives the bytes back.
    """
    return F.make_valid_utf8(binary.cast("string"))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


@functools.lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) and its ASCII equivalent.

    Built from the Unicode database rather than written out: decimal digits
    come in runs of ten, so the table follows from the category rule.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Replace decimal digits of any script by the ASCII digits 0 to 9."""
    src, dst = _digit_table()
    return F.translate(text, src, dst)
