"""Strict JSON documents and lenient field coercion on Spark variants.

``parse_json`` keeps the first complete value of a text and ignores what
follows it. A text is exactly one JSON value when wrapping it as the single
element of an array parses to a one-element array, and, if the text contains
``]``, wrapping it as the value of an object also parses. Text after the first
value either breaks the array wrap or starts with ``]``, which breaks the
object wrap; so most payloads are parsed once and none is accepted wrongly.
Duplicate keys keep their last value: expressions built inside
``last_duplicate_wins`` read the setting when the DataFrame is built.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .numbers import text_to_long


DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextlib.contextmanager
def last_duplicate_wins(spark: SparkSession):
    """Build variant parses in which a repeated key keeps its last value.

    The setting is captured when a DataFrame is analysed, so it is switched
    on only while the parsing DataFrame is built and then restored.
    """
    before = spark.conf.get(DUPLICATE_KEYS, None)
    spark.conf.set(DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DUPLICATE_KEYS)
        else:
            spark.conf.set(DUPLICATE_KEYS, before)


def as_array(text: Column) -> Column:
    """The variant of an array around ``text``, or SQL null if that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def single_json_value(text: Column, arr: Column | None = None) -> Column:
    """The variant of ``text`` when it holds exactly one JSON value (with
    surrounding white space), else SQL null. ``arr`` is ``as_array(text)`` when
    already computed: as a column of its own it is parsed once, not for each use."""
    arr = as_array(text) if arr is None else arr
    return F.when(_ends_after_first(text, arr), F.try_variant_get(arr, "$[0]", "variant"))


def _ends_after_first(text: Column, arr: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of ``text``."""
    second = F.try_variant_get(arr, "$[1]", "variant")
    closes_early = F.when(text.contains("]"),
                          F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNull())
    return second.isNull() & ~F.coalesce(closes_early, F.lit(False))


def _starts_object(text: Column) -> Column:
    """Whether the first character after white space opens an object; in a text that holds
    one JSON value, that value is then an object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def single_json_object(text: Column, arr: Column | None = None) -> Column:
    """The variant of ``text`` when it is exactly one JSON object, else null;
    ``arr`` is as in ``single_json_value``."""
    return F.when(_starts_object(text), single_json_value(text, arr))


def is_single_object(text: Column, arr: Column) -> Column:
    """Whether ``text``, of which ``arr`` is ``as_array(text)``, is exactly one JSON object.
    ``object_field`` then reads its members from ``arr``, without a copy of the object."""
    return arr.isNotNull() & _starts_object(text) & _ends_after_first(text, arr)


def object_field(arr: Column, name: str) -> Column:
    """A member of the object in ``arr`` (see ``is_single_object``) as a variant; SQL null when absent."""
    return F.try_variant_get(arr, f"$[0].{name}", "variant")


def field(obj: Column, name: str) -> Column:
    """A member of a variant object as a variant; SQL null when absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """The variant's type name: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def lenient_long(v: Column, k: Column | None = None) -> Column:
    """Coerce a present variant to a 64-bit integer the way Python's ``int``
    does for JSON values: integers as they are, finite fractions and
    exponents truncated toward zero, booleans as 1 and 0, and strings of
    decimal digits (sign, white space, single underscores) as their value.
    JSON null, other strings, arrays, objects, non-finite and out-of-range
    numbers give null. ``k`` is ``kind(v)`` when already computed."""
    k = kind(v) if k is None else k
    dbl = F.try_variant_get(v, "$", "double")
    return (F.when((k == "BIGINT") | k.startswith("DECIMAL"), F.try_variant_get(v, "$", "bigint"))
            .when(k == "DOUBLE", F.when(~F.isnan(dbl) & (F.abs(dbl) != F.lit(float("inf"))),
                                        dbl.try_cast("bigint")))
            .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint"))
            .when(k == "STRING", text_to_long(F.try_variant_get(v, "$", "string"))))


def lenient_long_fault(v: Column, name: str, low: int | None = None,
                       high: int | None = None, k: Column | None = None,
                       value: Column | None = None) -> Column:
    """Why ``lenient_long`` rejects a present field, or null when it accepts.
    ``low`` and ``high`` bound the accepted value; ``k`` and ``value`` are
    the field's kind and coerced value when already computed."""
    k = kind(v) if k is None else k
    value = lenient_long(v, k) if value is None else value
    in_range = F.lit(True)
    if low is not None:
        in_range = in_range & (value >= F.lit(low))
    if high is not None:
        in_range = in_range & (value <= F.lit(high))
    return (F.when(k == "VOID", F.lit(f"{name} is null"))
            .when(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(f"{name} is not a number"))
            .when(value.isNull(), F.concat(F.lit(f"{name} is not an integer: "), F.to_json(v)))
            .when(~in_range, F.concat(F.lit(f"{name} out of range: "), value.cast("string"))))


def lenient_string_fault(v: Column, name: str, k: Column | None = None) -> Column:
    """Why a present field is not a string or null, or null when it is."""
    k = kind(v) if k is None else k
    return F.when((k != "STRING") & (k != "VOID"),
                  F.concat(F.lit(f"{name} is not a string: "), F.to_json(v)))


def lenient_string(v: Column, k: Column | None = None) -> Column:
    """A string field's text; null for JSON null and other types."""
    k = kind(v) if k is None else k
    return F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
