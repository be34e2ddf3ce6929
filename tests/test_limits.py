"""Values beyond what narrow orders, parsers and recursion defaults would bear."""

import json

from pyspark.sql import functions as F

from roadpulse.functions.json import parse_json_exact, parse_json_object
from roadpulse.operators.flatten import flatten_documents
from roadpulse.operators.points import store_points


def test_text_after_a_json_value_is_refused(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},2', "1],[2", "null", "7",
             '"x"', "[1]", "", " ", "ping", '{"a":', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(parse_json_exact("t").isNotNull().alias("one"),
                     parse_json_object("t").isNotNull().alias("object")).orderBy("i").collect()
    assert [r.one for r in rows] == [True, True] + [False] * 4 + [True] * 4 + [False] * 5
    assert [r.object for r in rows] == [True, True] + [False] * 13


def test_line_numbers_and_batches_of_any_size_keep_their_order(spark):
    rows = [(2 ** 62, 2 ** 31 - 1, 2.0), (2 ** 62, 4_194_304, 1.0), (5, 7, 0.0)]
    log = spark.createDataFrame(rows, "batch_id bigint, line_no int, _value double").selectExpr(
        "*", "'m' _measurement", "'s' sessionId", "'d' deviceId", "1L _time", "'f' _field")
    assert [(r["_value"], r["writes"]) for r in store_points(log).collect()] == [(2.0, 3)]


def test_deep_and_large_documents_are_flattened(spark):
    deep = 7
    for _ in range(120):
        deep = {"a": deep}
    docs = spark.createDataFrame([(1, json.dumps(deep))], "id int, t string").select(
        "id", F.parse_json("t").alias("doc"))
    assert flatten_documents(docs, ["id"], "doc").first()["number"] == 7
