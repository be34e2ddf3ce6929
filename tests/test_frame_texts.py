"""Frames read in one pass over their text equal those read from the parsed document."""

from roadpulse.operators import decode as Dc
from roadpulse.operators import detect as Dt

# made up for the test: odd and damaged frame texts
TEXTS = [
    None, "", "{}", "[]", "null", "5", '[{"accelerometer-x":1}]', '{"accelerometer-x":1}', ' {"accelerometer-x":1.5}\n',
    '{"accelerometer-x":1}{"accelerometer-x":2}', '{"accelerometer-x":1} x}', '{"accelerometer-x":1,}',
    '{"accelerometer-x":tru}', '{"accelerometer-x":1,"accelerometer-x":"a"}', '{"accelerometer-x":"1.5"}',
    '{"accelerometer-x":true,"accelerometer-y":2}', '{"accelerometer-x":-0.0}', '{"accelerometer-x":NaN}',
    "{'accelerometer-x':1}", '{"timestamp":1.0}', '{"timestamp":99999999999999999999,"accelerometer-y":3}',
    '{"deviceId":5,"sessionId":"a\\u0062"}', '{"\\u0061ccelerometer-x":7}', '{"_text_hash":1,"accelerometer-x":4}',
]


def frame_texts(spark):
    return spark.createDataFrame([(i, "k", None, text) for i, text in enumerate(TEXTS)],
                                 "rec_offset long, rec_key string, record_ts timestamp, value string")


def test_one_pass_equals_the_parsed_document(spark):
    got = Dc.decode_frames(frame_texts(spark)).orderBy("rec_offset")
    want = Dc.decode_frames(frame_texts(spark), keep_doc=True).drop("doc").orderBy("rec_offset")
    assert list(map(repr, got.collect())) == list(map(repr, want.collect()))


def test_filters_do_not_read_the_text_again(spark, tmp_path):
    frame_texts(spark).write.parquet(f"{tmp_path}/frames")
    rows = Dt.detector_rows(Dc.decode_frames(spark.read.parquet(f"{tmp_path}/frames"), distinct=False))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
