"""Worked cases with hand-built rows for the core operators."""

from pyspark.sql import functions as F

from roadpulse.functions.time import iso_nanos, ns_to_ms
from roadpulse.operators import archive as Ar
from roadpulse.operators import decode as Dc
from roadpulse.operators import detect as Dt
from roadpulse.operators import fleet as Fl
from roadpulse.operators import gateway as G
from roadpulse.operators import metrics as M
from roadpulse.operators import model as Md
from roadpulse.operators import panels as Pn
from roadpulse.operators import points as Pt
from roadpulse.operators.flatten import flatten_documents
from tests.rows import bodies, full, records

JSON = "application/json"


def test_readings_and_channels_keep_text_and_skip_empty_payloads(spark):
    b = bodies(spark, [
        (1, 1000, JSON, {"sessionId": "s1", "deviceId": "d1", "payload": [
            {"name": "accelerometer", "time": 5, "values": {"x": 1, "y": 2, "z": 3}},
            {"name": "battery", "time": 6,
             "values": {"batteryLevel": 0.5, "state": "unplugged"}}]}),
        (2, 2000, JSON, {"sessionId": "s1", "deviceId": "d1", "payload": []}),
    ])
    readings = G.envelope_readings(G.gateway_ingest(b).where("accepted"))
    assert sorted((r.post_id, r.position, r.n_values) for r in readings.collect()) == \
        [(1, 0, 3), (1, 1, 2)]
    channels = {r.channel: (r.kind, r.number, r.text)
                for r in G.reading_channels(readings).collect()}
    assert channels["accelerometer-x"] == ("number", 1.0, None)
    assert channels["battery-state"] == ("string", None, "unplugged")
    assert len(channels) == 5


def _alerts(spark, frames_rows, **kw):
    frames = Dc.decode_frames(records(spark, frames_rows))
    return Dt.threshold_alerts(Dt.detector_rows(frames), **kw)


def test_one_hard_row_alerts_on_both_sides_of_a_bucket_boundary(spark):
    alerts = _alerts(spark, [(0, "s1", 60_100, full(60_100, 10, -10, 10))])
    assert sorted(r.alert_ms for r in alerts.collect()) == [60_250, 61_000]


def test_a_mean_of_exactly_the_threshold_does_not_alert(spark):
    assert _alerts(spark, [(0, "s1", 60_100, full(60_100, 10, 10, 5))]).count() == 0


def test_model_windows_alert_once_per_bucket_with_last_position(spark):
    rows = [(i, "s1", t, full(t, 0, 0, 0, lat=50.0 + i)) for i, t in
            enumerate([10_000, 10_100, 10_300])]
    scored = Dt.detector_rows(Dc.decode_frames(records(spark, rows))).withColumn(
        "prediction", F.lit(1))
    flagged = Dt.flag_windows(scored)
    assert sorted(r.alert_ms for r in flagged.collect()) == list(range(11_000, 15_001, 1000))
    alerts = Dt.model_alerts(scored).collect()
    assert [(a.alert_ms, a.latitude, a.id) for a in alerts] == [(11_000, 52.0, "crash")]


def test_late_frames_are_judged_per_session(spark):
    times = [("a", 10_100), ("a", 11_500), ("a", 10_900), ("a", 13_000), ("a", 13_100),
             ("a", 10_200), ("b", 10_300), ("a", 20_000)]
    rows = [(i, k, t, {"timestamp": t * 1_000_000}) for i, (k, t) in enumerate(times)]
    late = Pt.late_frames(Dc.decode_frames(records(spark, rows)), block_size=2).collect()
    assert [(r.key, r.record_ms, r.max_seen_ms) for r in late] == [("a", 10_200, 13_100)]


def test_flatten_paths_and_null_leaves(spark):
    doc = '{"a": {"b": 1, "c": [2, {"d": null}]}, "e": {}, "f": []}'
    docs = spark.createDataFrame([(1, doc)], "id long, s string").select(
        "id", F.parse_json("s").alias("doc"))
    leaves = {r.path: (r.kind, r.number) for r in
              flatten_documents(docs, ["id"], "doc").collect()}
    assert leaves == {"a_b": ("number", 1.0), "a_c_0": ("number", 2.0),
                      "a_c_1_d": ("null", None)}


def test_nanosecond_times_are_exact(spark):
    df = spark.createDataFrame([(1704067200000999999,), (1704067200123456789,),
                                (-1,)], "ns long")
    rows = df.select(ns_to_ms("ns").alias("ms"), iso_nanos("ns").alias("iso")).collect()
    assert rows[0].ms == 1704067200000
    assert rows[1].iso == "2024-01-01T00:00:00.123456789"
    assert rows[2].iso == "1969-12-31T23:59:59.999999999"


def test_archive_columns_grow_and_never_drop(spark, tmp_path):
    table = str(tmp_path / "archive")
    b1 = records(spark, [(0, "k", 1000, {"a": 1}), (1, "k", 1000, {"a": 2, "b": "x"})])
    b2 = records(spark, [(2, "k", 2000, {"c": True, "d": None})])
    for batch_id, recs in enumerate([b1, b2]):
        Ar.append_batch(spark, Ar.object_records(recs), table, batch_id)
    out = Ar.read_archive(spark, table)
    types = dict(out.dtypes)
    assert types["a"] == "bigint" and types["b"] == "string" and types["c"] == "boolean"
    assert "d" not in types
    assert out.count() == 3
    assert out.where("b = 'x'").count() == 1


def test_line_protocol_escapes_and_skips_empty_points(spark):
    frames = Dc.decode_frames(records(spark, [
        (0, "s 1", 0, {"timestamp": 5, "sessionId": "s 1", "deviceId": "d1",
                       "accelerometer-x": 1.5, "accelerometer-y": None}),
        (1, "s 1", 0, {"timestamp": 6, "sessionId": "s 1", "deviceId": "d1"}),
    ]))
    points = Pt.resolve_points(Pt.frames_to_points(frames)).withColumn(
        "writes", F.lit(1))
    lines = [r.line for r in Pt.export_lines(points).collect()]
    assert lines == ["sensordata,deviceId=d1,sessionId=s\\ 1 accelerometer-x=1.5 5"]


def test_downsample_counts_each_point_once(spark):
    log = spark.createDataFrame(
        [(0, 0, "m", "s", "d", 100, "x", 1.0), (1, 0, "m", "s", "d", 100, "x", 1.0),
         (1, 1, "m", "s", "d", 900, "x", 3.0), (2, 0, "m", "s", "d", 2100, "x", 5.0)],
        "batch_id long, line_no int, _measurement string, sessionId string, "
        "deviceId string, _time long, _field string, _value double")
    out = Pn.downsample(Pt.store_points(log), 0, 2500, 1000).collect()
    assert sorted((r._time, r._value) for r in out) == [(1000, 2.0), (2500, 5.0)]


def test_vehicle_state_and_trail(spark):
    rows = [(0, "v", 0, {"timestamp": 1_000_000, "accelerometer-x": 1,
                         "location-speed": 5, "location-latitude": 50}),
            (1, "v", 0, {"timestamp": 2_000_000, "accelerometer-x": 1,
                         "location-longitude": 14}),
            (2, "v", 0, {"timestamp": 3_000_000, "accelerometer-x": 1,
                         "location-speed": 0})]
    frames = Dc.decode_frames(records(spark, rows))
    state = Fl.vehicle_state(Fl.telemetry_rows(frames)).first()
    assert state.speed == 0.0
    legacy = Fl.vehicle_state(Fl.telemetry_rows(frames, True), True).first()
    assert legacy.speed == 5.0
    trail = Fl.vehicle_trail(Fl.telemetry_rows(frames)).orderBy("rec_offset").collect()
    assert [(t.latitude, t.longitude) for t in trail] == [(50.0, 14.0), (50.0, 14.0)]


def test_classification_report(spark):
    scored = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)],
                                   "label int, prediction int")
    report = {r["class"]: r for r in Md.classification_report(Md.confusion(scored)).collect()}
    assert abs(report["accuracy"].precision - 0.6) < 1e-12
    assert abs(report["1"].f1 - 0.5) < 1e-12 and abs(report["0"].recall - 2 / 3) < 1e-12
    assert abs(report["macro avg"].f1 - 7 / 12) < 1e-12
    assert abs(report["weighted avg"].f1 - 0.6) < 1e-12


def test_gateway_rejects_with_the_first_failing_test(spark):
    b = bodies(spark, [
        (1, 0, JSON, {"deviceId": "d1", "payload": []}),
        (2, 0, JSON, '{"sessionId": "s1", "payload": ['),
        (3, 0, JSON, "[1, 2]"),
        (4, 0, "text/plain", {"sessionId": "s1"}),
        (5, 0, "application/vnd.phone+json; charset=utf-8", "﻿" + '{"sessionId": null}'),
        (6, 0, JSON, None),
    ])
    got = {r.post_id: (r.accepted, r.reason) for r in G.gateway_ingest(b).collect()}
    assert got == {1: (False, "no_session"), 2: (False, "json"), 3: (False, "not_object"),
                   4: (False, "content_type"), 5: (True, None), 6: (False, "json")}


def test_agent_metric_fields_and_unit(spark):
    b = bodies(spark, [(1, 0, None, {"payload": [
        {"name": "battery", "time": 1_500_000_000,
         "values": {"level": 0.5, "state": "full"}}]})])
    metrics = M.agent_metrics(b)
    m = metrics.first()
    assert m.tags == {"name": "battery"} and m.fields == {"values_level": 0.5}
    msg = M.metric_records(metrics, "p", "t", "k", unit="1s").first()
    assert msg.topic_name == "p-t" and '"timestamp":1' in msg.message


def test_training_csv_round_trip(spark, tmp_path):
    from roadpulse.sources.tables import read_table, read_training_csv, write_training_csv
    from tests.compare import data_dir
    samples = read_table(spark, data_dir("sf0.001"), "crash_samples", spread=False)
    path = str(tmp_path / "export")
    write_training_csv(samples.select("crash", "accel_z", *[c for c in samples.columns
                                                             if c not in ("crash", "accel_z")]),
                       path)
    back = read_training_csv(spark, path)
    assert back.dtypes == samples.dtypes
    cols = ["sample_id", "accel_x", "accel_y", "accel_z", "crash"]
    assert sorted(back.select(*cols).collect()) == sorted(samples.select(*cols).collect())


def test_tap_counts_without_changing_rows(spark):
    from roadpulse.operators.observe import tap
    df, seen = tap(spark.range(10), "ten")
    assert df.count() == 10
    assert seen.get == {"rows": 10}


def test_route_messages_splits_the_feed(spark):
    feed = spark.createDataFrame(
        [(1, '{"alert": {"title": "t"}, "streamId": "a"}'),
         (2, '{"accelerometer-x": 0.5, "streamId": "a"}'),
         (3, '{"accelerometer-x": 0, "streamId": "a"}'),
         (4, '{"alert": {"title": "t"}, "accelerometer-x": 2}')], "id long, message string")
    alerts, telemetry = Fl.route_messages(feed)
    assert sorted(r.id for r in alerts.collect()) == [1, 4]
    assert sorted(r.id for r in telemetry.collect()) == [2, 4]


def test_points_can_take_record_time(spark):
    frames = Dc.decode_frames(records(spark, [
        (0, "s", 7, {"timestamp": 5, "sessionId": "s", "accelerometer-x": 1.0})]))
    p = Pt.frames_to_points(frames, time_column=None).first()
    assert p._time == 7_000_000


def test_media_type_ignores_white_space_around_it(spark):
    from roadpulse.operators.gateway import gateway_ingest
    types = ["application/json\t", "application/json\n", "\r\napplication/JSON ;charset=utf-8", "application/json x"]
    rows = [(k, None, t, '{"sessionId": "made up"}') for k, t in enumerate(types)]
    bodies = spark.createDataFrame(rows, "post_id bigint, received_ts timestamp, content_type string, body string")
    accepted = {r.post_id: r.accepted for r in gateway_ingest(bodies).collect()}
    assert accepted == {0: True, 1: True, 2: True, 3: False}
