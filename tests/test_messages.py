"""Payload decoding and the two JSON parsers on hand-built messages."""

import datetime
import math
import re

import pytest
from pyspark.sql import functions as F

from streamlens import schemas
from streamlens.operators import messages as msg

T0 = datetime.datetime(2025, 11, 4, 9, 0, 0, tzinfo=datetime.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)


def messages(spark, payloads):
    rows = [(None, p if p is None or isinstance(p, bytes) else p.encode("utf-8"), "sales", 0, i,
             T0, 0, T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


# Payloads made up for the test, covering the documented parse cases.
LENIENT_CASES = [
    ('{"region":"n","amount":12}', ("n", 12, T0_MS)),
    ('{"region":"n","amount":12.7}', ("n", 12, T0_MS)),
    ('{"region":"n","amount":-12.7}', ("n", -12, T0_MS)),
    ('{"region":"n","amount":"12"}', ("n", 12, T0_MS)),
    ('{"region":"n","amount":" 1_000 "}', ("n", 1000, T0_MS)),
    ('{"region":"n","amount":"12.7"}', None),
    ('{"region":"n","amount":true}', ("n", 1, T0_MS)),
    ('{"region":"n","amount":false}', ("n", 0, T0_MS)),
    ('{"region":"n","amount":null}', None),
    ('{"region":"n"}', ("n", 0, T0_MS)),
    ('{"amount":3}', (None, 3, T0_MS)),
    ('{"region":null,"amount":3}', (None, 3, T0_MS)),
    ('{"region":5,"amount":3}', None),
    ('{"amount":[1]}', None),
    ('{bad', None),
    ('[1,2]', None),
    ('null', None),
    ('', None),
    ('42', None),
    ('"sale"', None),
    ("{'region':'n','amount':1}", None),
    ('{"amount":1,"amount":2}', (None, 2, T0_MS)),
    ('{"amount":1} x', None),
    ('{"amount":1}}', None),
    ('{"amount":1}]', None),
    ('{"amount":1}\n{}', None),
    ('{"amount":1}, {"amount":2}', None),
    ('  {"amount":1}\n', (None, 1, T0_MS)),
    ('{"amount":3000000000}', None),
    ('{"amount":1e400}', None),
    ('{"amount":1e3}', (None, 1000, T0_MS)),
    ('{"event_time":"1762246810449"}', (None, 0, 1762246810449)),
    ('{"event_time":1762246810}', (None, 0, 1762246810)),
    ('{"event_time":null}', None),
    ('{"region":"Ｅａｓｔ ","amount":2}', ("Ｅａｓｔ ", 2, T0_MS)),
    (None, None),
]


def test_lenient_parser_cases(spark):
    df = messages(spark, [p for p, _ in LENIENT_CASES])
    rows = msg.lenient_with_errors(df).orderBy("offset").collect()
    for (payload, expected), row in zip(LENIENT_CASES, rows):
        if expected is None:
            assert row.error, payload
        else:
            assert row.error is None, (payload, row.error)
            assert (row.region, row.amount, row.event_time) == expected, payload


def test_accepted_and_rejected_split_the_input(spark):
    df = messages(spark, [p for p, _ in LENIENT_CASES])
    rows = msg.lenient_with_errors(df)
    good, bad = msg.accepted(rows).count(), msg.rejected(rows).collect()
    assert good + len(bad) == len(LENIENT_CASES)
    assert all(r.error for r in bad)


def test_invalid_utf8_is_replaced(spark):
    # Deliberately corrupted bytes, made up for the test.
    df = messages(spark, [b'{"region":"n\xffx","amount":1}', b"ab\xc3"])
    rows = msg.decode_messages(df).orderBy("offset").collect()
    assert rows[0].text == '{"region":"n�x","amount":1}'
    assert rows[1].text == "ab�"
    good = msg.parse_lenient(df).collect()
    assert [r.region for r in good] == ["n�x"]


TYPED_CASES = [
    ('{"region":"n","amount":12}', (None, 12, "n", None)),
    ('{"region":"n","amount":12.7}', (None, None, "n", None)),
    ('{"region":"n","amount":"12"}', (None, None, "n", None)),
    ('{"region":"n","amount":true}', (None, None, "n", None)),
    ('{"region":5,"amount":1}', (None, 1, "5", None)),
    ("{'region':'n','amount':1}", (None, 1, "n", None)),
    ('{"amount":1,"amount":2}', (None, 2, None, None)),
    ('{"amount":1} x', (None, 1, None, None)),
    ('{"amount":3000000000}', (None, None, None, None)),
    ('[1,2]', (None, None, None, None)),
    ('{bad', (None, None, None, None)),
    ('{"order_id":7,"event_time":5}', (7, None, None, 5)),
    ('{"amount":1,"amount":"x","region":"a"}', (None, None, "a", None)),  # a repeated field keeps its last value
    ('{"amount":1,"amount":"1"}', (None, None, None, None)),
    ('{"amount":1,"amount":1.0,"event_time":2}', (None, None, None, 2)),
    ('{"amount":"x","amount":4}', (None, 4, None, None)),
    ('{"amount":4,"amount":null,"region":"a","region":5}', (None, None, "5", None)),
    ("{'event_time':1, 'event_time' : true, 'order_id':3}", (3, None, None, None)),
    ('{"amount":1,"amount":{"a":1,"a":2},"order_id":8}', (8, None, None, None)),
    ('{"amount":5,"note":{"amount":"x"}}', (None, 5, None, None)),
    ('{"amount":5,"amount":6,"order_id":99999999999}', (None, 6, None, None)),
    (None, (None, None, None, None)),
]


def test_typed_parser_keeps_every_row(spark):
    df = messages(spark, [p for p, _ in TYPED_CASES])
    rows = msg.parse_typed(df).orderBy("offset").collect()
    assert len(rows) == len(TYPED_CASES)
    for (payload, expected), row in zip(TYPED_CASES, rows):
        assert (row.order_id, row.amount, row.region, row.event_time) == expected, payload


def test_filter_amount_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame([(150,), (151,), (None,), (5000,)], "amount int")
    assert sorted(r.amount for r in msg.filter_amount(df).collect()) == [151, 5000]
    assert msg.filter_amount(df, 200).count() <= msg.filter_amount(df, 150).count()


NUMERIC_CASES = [
    ("24.29", 24.29), (" 24.5 ", 24.5), ("5.", 5.0), (".5", 0.5), ("1_000", 1000.0), ("+21", 21.0),
    ("-3", -3.0), ("2.5e1", 25.0), ("1e1_0", 1e10), ("22.0\n", 22.0), ("٣٤.٥", 34.5),
    ("nan", float("nan")), ("-Infinity", float("-inf")), ("INF", float("inf")),
    ("", None), ("1f", None), ("1.5d", None), ("0x1p3", None), ("1,5", None), ("abc", None),
    ("1__0", None), ("_1", None), ('{"sensor_id": "s"}', None),
]


def test_numeric_messages_follow_python_float(spark):
    df = messages(spark, [p for p, _ in NUMERIC_CASES] + [None])
    got = {r.offset: r.number for r in msg.parse_numeric(df).collect()}
    for i, (text, expected) in enumerate(NUMERIC_CASES):
        if expected is None:
            assert i not in got, text
        elif math.isnan(expected):
            assert math.isnan(got[i]), text
        else:
            assert got[i] == expected, text
            assert float(text) == expected


def test_sensor_readings_null_bad_fields(spark):
    payloads = ['{"sensor_id":"SENSOR_2","temperature":23.1,"humidity":40,"timestamp":1762246800}',
                '{"sensor_id":"s","temperature":"23.1","humidity":null,"timestamp":1.5}',
                '{"sensor_id":"s","temperature":"NaN"}', '24.5', '{"sensor_id":"s","temp', None]
    rows = msg.parse_sensor(messages(spark, payloads)).orderBy("offset").collect()
    got = [(r.sensor_id, r.temperature, r.humidity, r.timestamp) for r in rows]
    assert got == [("SENSOR_2", 23.1, 40.0, 1762246800), ("s", None, None, None), ("s", None, None, None),
                   (None, None, None, None), (None, None, None, None), (None, None, None, None)]


def test_encode_round_trips_through_typed_parse(spark):
    rows = [("north", 5, 1762246800442), ("a \"quoted\" ñ", -3, None), (None, None, 7)]
    df = spark.createDataFrame(rows, "region string, amount int, event_time bigint")
    enc = msg.encode_json(df)
    back = msg.parse_typed(enc.select("value"), keep=()).collect()
    assert sorted(map(tuple, back), key=str) == sorted([(None, a, r, e) for r, a, e in rows], key=str)


def test_lenient_parser_is_compiled_and_parses_once(spark, sf001, capsys):
    table = spark.read.schema(schemas.MESSAGE).parquet(f"{sf001}/sale_messages.parquet")
    parsed = msg.parse_lenient(table, keep=("read_at",))
    parsed.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets larger methods for ever
    parsed.explain()
    assert capsys.readouterr().out.count("concat([, ") == 1


def test_lenient_fields_are_read_without_copying_the_object(spark):
    plan = msg.lenient_with_errors(messages(spark, ['{"amount":1}']))._jdf.queryExecution().analyzed().toString()
    assert "$[0].amount" in plan and "$[0]," not in plan
