import datetime as dt
import json

from pyspark.sql import types as T
from ridelake.operators.json_fields import inferred_type, json_fields
from ridelake.plans import feed_schema

T1, T2 = (dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc) for d in (9, 10))
# Replies made up for the test.
BODIES = [
    ("a", T1, ' {"x":1,"X y":[1.0,-2,1e3,null],"x":"last counts"} \n'),
    ("a", T2, '{"x":{"in.ner":[[],{}]},"n":' + "9" * 5000 + "}"),
    ("a", T2, "{} {}"), ("a", T2, "<html>"), ("a", T2, ""), ("a", T2, None), ("a", T2, '{"x":NaN}'), ("a", T2, "[" * 200_000),
    ("b", T1, "true"), ("b", T2, "true"), ("b", T2, '{"\\ud800":null}'),
]


def test_every_value_counts_at_any_depth(spark):
    rows = json_fields(spark.createDataFrame(BODIES, "g string, at timestamp, body string"), "g", "body", "at")
    found = {(r.g, r.path, r.type): (r.occurrences, r.first_seen.day, r.last_seen.day) for r in rows.collect()}
    assert found == {
        ("a", "$", "object"): (2, 9, 10), ("a", "$.x", "string"): (1, 9, 9), ("a", "$.X y", "array"): (1, 9, 9),
        ("a", "$.X y[]", "double"): (2, 9, 9), ("a", "$.X y[]", "integer"): (1, 9, 9), ("a", "$.X y[]", "null"): (1, 9, 9),
        ("a", "$.x", "object"): (1, 10, 10), ("a", "$.x.in.ner", "array"): (1, 10, 10), ("a", "$.x.in.ner[]", "array"): (1, 10, 10),
        ("a", "$.x.in.ner[]", "object"): (1, 10, 10), ("a", "$.n", "integer"): (1, 10, 10),
        ("b", "$", "boolean"): (2, 9, 10), ("b", "$", "object"): (1, 10, 10), ("b", "$.?", "null"): (1, 10, 10),
    }


def test_inferred_type_reads_what_was_found(spark):
    record = {"i": 1, "d": [1, 2.5], "s": "t", "b": True, "n": None, "o": {"a.b": [{"k": 1}]}, "mixed": [1, "t"], "none": []}
    texts = spark.createDataFrame([("g", T1, json.dumps(record)), ("g", T1, '{"I":2}')], "g string, at timestamp, body string")
    found = inferred_type(json_fields(texts, "g", "body", "at"))
    long, text = T.LongType(), T.StringType()
    expected = {
        "b": T.BooleanType(), "d": T.ArrayType(T.DoubleType()), "mixed": T.ArrayType(text), "n": text, "none": T.ArrayType(text),
        "o": T.StructType([T.StructField("a.b", T.ArrayType(T.StructType([T.StructField("k", long)])))]), "s": text,
    }
    types = {f.name: f.dataType for f in found.fields}
    assert {k: v for k, v in types.items() if k.lower() != "i"} == expected and sum(k.lower() == "i" for k in types) == 1


def test_without_replies_only_the_added_columns_are_known(spark):
    none = feed_schema.reply_fields(spark.createDataFrame([], "endpoint string, requested_at timestamp, status int, body string"))
    assert none.count() == 0
    assert feed_schema.bronze_schema(none, "paradas_by_linha").fieldNames() == ["snapshot_ts", "cl"]
