"""Decoding student and metric messages, and encoding them back."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import topic_rows
from keyfold.functions import json_records
from keyfold.functions import (
    decode_metrics,
    decode_students,
    encode_student_json,
    json_string_literal,
)


def _decode(spark, values):
    df = decode_students(topic_rows(spark, values)).orderBy("offset")
    return [(r["reason"], r["id"], r["name"], r["password"], r["age"]) for r in df.collect()]


def test_student_decoding_rules(spark):
    got = _decode(spark, [
        '{"age":18,"id":1,"name":"user1","password":"password1"}',
        '{"id":1}',
        '{"id":1,"x":2}',
        '{"ID":"7","Name":5}',
        '{"Age": "21", "id": "-3", "PASSWORD": null}',
        '{"name":"\\u00c9l\\tx","id":2}',
        '  {"id" : 4 , "name" : "a b " }  ',
        '{"name":{"x":[1,2]},"id":0}',
    ])
    assert got == [
        (None, 1, "user1", "password1", 18),
        (None, 1, None, None, 0),
        (None, 1, None, None, 0),
        (None, 7, "5", None, 0),
        (None, -3, None, None, 21),
        (None, 2, "Él\tx", None, 0),
        (None, 4, "a b ", None, 0),
        (None, 0, '{"x":[1,2]}', None, 0),
    ]


def test_student_rejections_with_reason(spark):
    got = _decode(spark, [
        None, "", "  \n", "{bad", '{"a":1} x', '{"a":1},{"b":2}', "{'id':1}",
        "[1,2]", "5", "null", '"text"',
        '{"id":1,"id":2}', '{"id":1,"ID":2}', '{"age":1,"Age":1}',
        '{"id":2147483648}', '{"id":7.0}', '{"id":1e3}', '{"age":"12a"}', '{"id":true}',
        '{"id":"+5"}',
    ])
    assert [r[0] for r in got] == [
        "null", "empty", "empty", "malformed", "malformed", "malformed", "malformed",
        "not_object", "not_object", "not_object", "not_object",
        "repeated_field", "repeated_field", "repeated_field",
        "bad_number", "bad_number", "bad_number", "bad_number", "bad_number", "bad_number",
    ]


def test_decoding_laws_key_order_space_and_escapes(spark):
    got = _decode(spark, [
        '{"age":20,"id":5,"name":"Zoë 李","password":"p"}',
        '{ "password" : "p" , "name" : "Zo\\u00eb \\u674e" , "id" : 5 , "age" : 20 }',
    ])
    assert got[0] == got[1]


def test_invalid_utf8_is_replaced(spark):
    # Made-up bytes for the test: a valid object with one invalid byte in a name.
    raw = b'{"id":1,"name":"a\xffb"}'
    df = spark.createDataFrame([(raw,)], "value binary")
    row = decode_students(df).first()
    assert row["reason"] is None and row["name"] == "a�b"


def test_metric_decoding(spark):
    values = [
        '{"fields":{"init":2.7244873E7,"used_percent":90,"bad":"x","s":"1.5"},"name":"mem",'
        '"tags":{"cluster":"demo","host_ip":"192.0.2.1","n":5,"z":null},"timestamp":1704067200000}',
        '{"NAME":"Cpu","Timestamp":"1704067200"}',
        '{"name":"x","timestamp":1.5}',
        '{"name":"x","fields":5}',
        '{"name":"x","tags":[1]}',
        '{"name":"x","name":"y"}',
        '{"fields":{"a":1',
    ]
    rows = decode_metrics(topic_rows(spark, values)).orderBy("offset").collect()
    first = rows[0]
    assert first["reason"] is None
    assert first["fields"] == {"init": 27244873.0, "used_percent": 90.0, "bad": None, "s": 1.5}
    assert first["tags"] == {"cluster": "demo", "host_ip": "192.0.2.1", "n": "5", "z": None}
    assert first["timestamp_ms"] == 1704067200000
    second = rows[1]
    assert (second["reason"], second["name"], second["timestamp_ms"], second["fields"],
            second["tags"]) == (None, "Cpu", 1704067200, None, None)
    assert [r["reason"] for r in rows[2:]] == [
        "bad_timestamp", "bad_fields", "bad_tags", "repeated_field", "malformed"]


def test_encode_student_json_and_round_trip(spark):
    # Made-up names for the test, with quotes, backslashes and control characters.
    rows = [(1, 'a"b\\c', None, 18), (-5, "x\x01\x1f\n\t\x08\x0c/é", "p", 0), (0, None, None, -1)]
    df = spark.createDataFrame(rows, "id int, name string, password string, age int")
    encoded = [r[0] for r in df.select(encode_student_json()).collect()]
    assert encoded[0] == '{"age":18,"id":1,"name":"a\\"b\\\\c"}'
    assert encoded[1] == '{"age":0,"id":-5,"name":"x\\u0001\\u001f\\n\\t\\b\\f/é","password":"p"}'
    assert encoded[2] == '{"age":-1,"id":0}'
    back = _decode(spark, encoded)
    assert [(r[1], r[2], r[3], r[4]) for r in back] == rows


def test_json_string_literal_plain(spark):
    row = spark.range(1).select(json_string_literal(F.lit("plain")).alias("j")).first()
    assert row["j"] == '"plain"'


def test_repeated_fields_spelled_with_escapes_or_nested(spark):
    got = _decode(spark, [
        '{"id":1,"\\u0069d":2}',              # the same key, once escaped
        '{"id":1,"x":{"id":2},"name":"id"}',  # nested and value "id" are not repeats
        '{"Name":"a","name":"b"}',
        '{"email":1,"email":2,"id":3}',       # repeats of other keys are ignored
    ])
    assert [g[0] for g in got] == ["repeated_field", None, "repeated_field", None]
    assert got[1][1:] == (1, "id", None, 0) and got[3][1] == 3


def test_text_after_the_object_is_malformed(spark):
    """Made-up messages that close the surrounding array themselves."""
    values = ['{"id":1}] garbage', '{"id":1}],[{"id":2}', '{"id":1},{"id":2}', '{"id":1},{}] x', '[{"id":1}]', '{"id":1}']
    rows = decode_students(topic_rows(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == ["malformed", "malformed", "malformed", "malformed", "not_object", None]


def test_only_numeric_text_becomes_a_double(spark):
    value = '{"name":"m","timestamp":1,"fields":{"a":"NaN","b":"1d","c":"Infinity","d":"1.5e3","e":-2,"f":"x"},"tags":{}}'
    row = decode_metrics(topic_rows(spark, [value])).first()
    assert row.fields == {"a": None, "b": None, "c": None, "d": 1500.0, "e": -2.0, "f": None}


def test_metric_names_and_maps_have_their_json_types(spark):
    """Made-up messages whose values have other types, or only look as if they had."""
    cases = {
        '{"name":5}': "bad_name", '{"Name":{"a":1}}': "bad_name", '{"name":"5"}': None, '{"NAME":"{x"}': None, '{"name":null}': None,
        '{"tags":{"a":{"b":1}}}': "bad_tags", '{"tags":{"a":[1]}}': "bad_tags", '{"Tags":{"a":[1]}}': "bad_tags",
        '{"tags":{"a":"{b","c":null}}': None, '{"Tags":{"a":"[1]"}}': None,
        '{"Fields":"{\\"a\\":1}"}': "bad_fields", '{"Fields":{"a":1}}': None, '{"fields":"{\\"a\\":1}"}': "bad_fields",
        '{"TAGS":"{\\"a\\":1}"}': "bad_tags", '{"Tags":null,"Fields":null}': None,
    }
    rows = decode_metrics(topic_rows(spark, list(cases))).orderBy("offset").collect()
    assert {r.text: r.reason for r in rows} == cases


def test_numbers_in_text_fields_keep_their_digits(spark):
    assert _decode(spark, [
        '{"x":{"name":1.50},"name":1.5}', '{"name":1e400,"password":"1.50"}', '{"NAME":1e2,"password":-0.10}',
        '{"s":"a: 7.0 \\" 8.0","name":7.00}', '{"name":"Infinity","password":"\\"Infinity\\""}',
    ]) == [(None, 0, "1.5", None, 0), (None, 0, "1e400", "1.50", 0), (None, 0, "1e2", "-0.10", 0), (None, 0, "7.00", None, 0),
           (None, 0, "Infinity", '"Infinity"', 0)]


def test_digits_end_with_the_text(spark):
    assert [r[0] for r in _decode(spark, ['{"id":"12\\n"}', '{"age":"7\\n"}'])] == ["bad_number"] * 2
    rows = decode_metrics(topic_rows(spark, ['{"timestamp":"7\\n"}'])).collect()
    assert rows[0]["reason"] == "bad_timestamp"


def test_tags_keep_the_digits_of_numbers(spark):
    message = '{"tags":{"v":1.10,"w":"1.10","e":1e2,"i":7,"b":true,"n":null,"t":"x 1.20"},"fields":{"v":2.50}}'
    for text in (message, message.replace('"tags"', '"Tags"')):
        row = decode_metrics(topic_rows(spark, [text])).first()
        assert row["tags"] == {"v": "1.10", "w": "1.10", "e": "1e2", "i": "7", "b": "true", "n": None, "t": "x 1.20"}
        assert row["fields"] == {"v": 2.5}


def test_usual_messages_decode_as_all_others_do(spark, monkeypatch):
    base = '{"age":20,"id":7,"name":"a","password":"b"}'
    near = [base, base.replace("20", "020"), base.replace('"b"', '"b",'), base.replace('"a"', '"a\\u0041"'), base + " ", base + "\n",
            base.replace("7", "2147483648"), base.replace("7", "-0"), base.replace('"a"', '"1.50"'), base.replace('"a"', '"a\tb"')]
    point = '{"fields":{"x":1.50,"y":2E3},"name":"mem","tags":{"h":"1"},"timestamp":5}'
    odd = [point, point.replace("2E3", "2E3,"), point.replace("1.50", "1."), point.replace('{"x":1.50,"y":2E3}', "{}"),
           point.replace('{"h":"1"}', "{}"), point.replace(":5}", ":99999999999999999999}"), point.replace('"mem"', '"5"'),
           point.replace('"h":"1"', '"h":"[1","i":"1.50"'), point.replace('"x":1.50', '"x":"1.50"')]
    first = _decode(spark, near), decode_metrics(topic_rows(spark, odd)).drop("timestamp").collect()
    assert first[0][0] == (None, 7, "a", "b", 20) and first[1][0]["fields"] == {"x": 1.5, "y": 2000.0}
    for pattern in ("_USUAL_STUDENT", "_USUAL_METRIC"):
        monkeypatch.setattr(json_records, pattern, r"never\A")
    assert (_decode(spark, near), decode_metrics(topic_rows(spark, odd)).drop("timestamp").collect()) == first
