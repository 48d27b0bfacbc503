"""Decoding, parsing, filtering and encoding of message payloads.

Two JSON parsers are offered because consumers disagree on what a bad
payload means. ``parse_typed`` applies a declared schema and keeps every row,
nulling fields that are absent or of the wrong type. ``parse_lenient`` coerces
fields the way a Python consumer does and rejects the whole event on any
failure; ``lenient_with_errors`` keeps the reason so rejects can be set aside.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from .. import schemas
from ..functions import jsonvalue as jv
from ..functions.numbers import text_to_double
from ..functions.text import utf8_text
from ..functions.timecols import epoch_ms
from .once import evaluate_once

MESSAGE_ID = ["topic", "partition", "offset"]
INT_MIN, INT_MAX = -2**31, 2**31 - 1


def decode_messages(df: DataFrame, value: str = "value", keep: tuple = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Message bytes as UTF-8 text beside the record's coordinates and timestamp."""
    return df.select(*keep, utf8_text(F.col(value)).alias("text"))


def parse_typed(df: DataFrame, schema=schemas.SALE, value: str = "value",
                keep: tuple = tuple(MESSAGE_ID), options: dict | None = None) -> DataFrame:
    """Parse payloads against ``schema`` and flatten; no row is dropped.

    Spark's JSON reader semantics apply: absent, null or wrongly typed fields
    are null while the others keep their values, single quotes are accepted,
    a repeated field keeps its last value and text after the first complete
    value is ignored. A payload that is not JSON gives nulls throughout.
    """
    opts = {"mode": "PERMISSIVE"}
    opts.update(options or {})
    staged = df.select(*keep, utf8_text(F.col(value)).alias("_text"))
    staged = staged.select("*", F.from_json("_text", schema, opts).alias("_data"),
                           *_last_values(F.col("_text"), [f.name for f in schema], opts))
    return staged.select(*keep, *(_of_last_value(f).alias(f.name) for f in schema))


def _last_values(text: Column, names: list[str], opts: dict) -> list[Column]:
    """Structs ``_last_text`` and ``_last_kind`` with the last value of each field; null
    for the usual payload, which names no field twice and so needs no further parse."""
    named = r"""["'](%s)["']\s*:""" % "|".join(map(re.escape, names))
    repeated = text.rlike(f"(?s){named}.*" + r"""["']\1["']\s*:""")
    return [F.when(repeated, F.from_json(text, ", ".join(f"`{n}` {kind}" for n in names), opts)).alias(alias)
            for kind, alias in (("string", "_last_text"), ("variant", "_last_kind"))]


def _of_last_value(field: StructField) -> Column:
    """The parsed field, or null where its last value has the wrong type: the JSON reader
    then still holds an earlier one."""
    parsed, text = F.col(f"_data.{field.name}"), F.col(f"_last_text.{field.name}")
    if field.dataType == StringType():
        return parsed
    quoted = jv.kind(F.col(f"_last_kind.{field.name}")) == "STRING"
    stale = F.col("_last_text").isNotNull() & (quoted | ~text.try_cast(field.dataType).eqNullSafe(parsed))
    return F.when(~F.coalesce(stale, F.lit(False)), parsed)


def _lenient_columns(df: DataFrame, clock: Column, value: str, keep: list) -> DataFrame:
    """All rows with the lenient fields and an ``error`` column (null when
    accepted). Built in stages so each payload is parsed once."""
    staged = df.select(*keep, F.col(value).isNull().alias("_null"),
                       utf8_text(F.col(value)).alias("payload"), clock.alias("_clock"))
    with jv.last_duplicate_wins(df.sparkSession):
        staged = staged.select("*", jv.as_array(F.col("payload")).alias("_arr"))
        staged = staged.select("*", jv.is_single_object(F.col("payload"), F.col("_arr")).alias("_single"))
    staged = staged.select("*", *(F.when(F.col("_single"), jv.object_field(F.col("_arr"), name)).alias(alias)
                                  for name, alias in (("region", "_r"), ("amount", "_a"), ("event_time", "_e"))))
    staged = staged.select("*", jv.kind(F.col("_r")).alias("_rk"), jv.kind(F.col("_a")).alias("_ak"),
                           jv.kind(F.col("_e")).alias("_ek"))
    r, a, e = F.col("_r"), F.col("_a"), F.col("_e")
    rk, ak, ek = F.col("_rk"), F.col("_ak"), F.col("_ek")
    staged = staged.select("*", jv.lenient_long(a, ak).alias("_av"), jv.lenient_long(e, ek).alias("_ev"))
    # The JVM never compiles a method of over 8,000 bytes; the generator divides this one.
    staged = evaluate_once(staged.drop("_arr"))
    av, ev = F.col("_av"), F.col("_ev")
    error = F.coalesce(
        F.when(F.col("_null"), F.lit("payload is null")),
        F.when(~F.col("_single"), F.lit("payload is not a single JSON object")),
        F.when(r.isNotNull(), jv.lenient_string_fault(r, "region", rk)),
        F.when(a.isNotNull(), jv.lenient_long_fault(a, "amount", INT_MIN, INT_MAX, ak, av)),
        F.when(e.isNotNull(), jv.lenient_long_fault(e, "event_time", k=ek, value=ev)))
    return staged.select(
        *keep, "payload",
        F.when(r.isNotNull(), jv.lenient_string(r, rk)).alias("region"),
        F.when(a.isNull(), F.lit(0)).otherwise(av).try_cast("int").alias("amount"),
        F.when(e.isNull(), F.col("_clock")).otherwise(ev).alias("event_time"),
        error.alias("error"))


def lenient_with_errors(df: DataFrame, clock: str = "read_at", value: str = "value",
                        keep: tuple = tuple(MESSAGE_ID)) -> DataFrame:
    """Every row, leniently parsed, with ``payload`` text and ``error``.

    Rules: the text (invalid UTF-8 bytes replaced) must be exactly one JSON
    object; ``region`` is a string or absent/null; ``amount`` and
    ``event_time`` are coerced as Python's ``int`` would (integers, truncated
    finite fractions, booleans, digit strings), JSON null and other values
    reject. A missing ``amount`` is 0 and a missing ``event_time`` is the
    clock in epoch milliseconds. ``amount`` must fit INT.
    """
    return _lenient_columns(df, epoch_ms(F.col(clock)), value, list(keep))


def parse_lenient(df: DataFrame, clock: str = "read_at", value: str = "value",
                  keep: tuple = tuple(MESSAGE_ID)) -> DataFrame:
    """Accepted events only: ``keep`` columns plus region, amount, event_time."""
    rows = lenient_with_errors(df, clock, value, keep)
    return accepted(rows, keep)


def accepted(rows: DataFrame, keep: tuple = tuple(MESSAGE_ID)) -> DataFrame:
    """The accepted side of ``lenient_with_errors``."""
    fields = [*keep, "region", "amount", "event_time"]
    judged = rows.select(*fields, F.col("error").isNull().alias("_accepted"))
    return evaluate_once(judged).filter("_accepted").select(*fields)


def rejected(rows: DataFrame, keep: tuple = tuple(MESSAGE_ID)) -> DataFrame:
    """The rejected side of ``lenient_with_errors``: payload and error."""
    return evaluate_once(rows).filter(F.col("error").isNotNull()).select(*keep, "payload", "error")


def filter_amount(df: DataFrame, threshold: int = 150, column: str = "amount") -> DataFrame:
    """Rows whose amount is strictly above ``threshold``; nulls are dropped."""
    return evaluate_once(df).filter(F.col(column) > F.lit(threshold))


def parse_numeric(df: DataFrame, value: str = "value",
                  keep: tuple = ("topic", "partition", "offset", "read_at")) -> DataFrame:
    """Messages whose whole text is a number, with that number as a double."""
    number = text_to_double(utf8_text(F.col(value)))
    return evaluate_once(df.select(*keep, number.alias("number"))).filter(F.col("number").isNotNull())


def parse_sensor(df: DataFrame, value: str = "value", keep: tuple = tuple(MESSAGE_ID)) -> DataFrame:
    """Sensor readings against the declared schema; every row is kept.

    Only JSON numbers count as temperature and humidity: quoted numbers and
    ``NaN`` strings are null.
    """
    return parse_typed(df, schemas.SENSOR_READING, value, keep,
                       {"allowNonNumericNumbers": "false"})


def encode_json(df: DataFrame, fields: tuple = ("region", "amount", "event_time"),
                name: str = "value") -> DataFrame:
    """Add the UTF-8 JSON object of ``fields`` as a binary message value.

    Null fields are left out of the object.
    """
    return df.select("*", F.to_json(F.struct(*fields)).cast("binary").alias(name))
