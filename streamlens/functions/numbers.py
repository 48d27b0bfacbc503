"""Recognising numbers written as text.

The rule is Python's ``float``: optional sign, then a decimal number (digits
with an optional fraction, or a fraction alone, then an optional exponent;
single underscores may separate digits; digits of any script count), or
``inf``, ``infinity`` or ``nan`` in any letter case, with surrounding white
space ignored. Spark's own cast is wider (``1.5d``, ``0x1p3``) and narrower
(``1_000``), so the text is checked against this rule first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ascii_digits, strip_space

# Possessive, so that the length of a number doesn't deepen the matcher's stack.
_DIGITS = r"\d++(?:_\d++)*+"
DECIMAL_PATTERN = (rf"(?U)^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})"
                   rf"(?:[eE][+-]?{_DIGITS})?$")
SPECIAL_PATTERN = r"(?i)^[+-]?(?:inf|infinity|nan)$"
INTEGER_PATTERN = rf"(?U)^[+-]?{_DIGITS}$"


def text_to_double(text: Column) -> Column:
    """The nearest double to ``text`` when it is a number, else null."""
    s = strip_space(text)
    plain = ascii_digits(F.regexp_replace(s, "_", ""))
    special = F.lower(F.regexp_replace(s, r"^\+", ""))
    return (F.when(s.rlike(DECIMAL_PATTERN), plain.try_cast("double"))
            .when(s.rlike(SPECIAL_PATTERN),
                  F.when(special.startswith("-"),
                         F.when(special == "-nan", F.lit(float("nan"))).otherwise(F.lit(float("-inf"))))
                  .when(special == "nan", F.lit(float("nan")))
                  .otherwise(F.lit(float("inf")))))


def text_to_long(text: Column) -> Column:
    """The integer written in ``text`` (sign, digits, single underscores,
    surrounding white space), or null when it is not one or overflows."""
    s = strip_space(text)
    return F.when(s.rlike(INTEGER_PATTERN),
                  ascii_digits(F.regexp_replace(s, "_", "")).try_cast("bigint"))
