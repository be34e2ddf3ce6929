"""What the plans of jobs over many rows keep and exchange. All rows are made up for the tests."""

import re

from pyspark.sql import functions as F

from roadpulse.operators import detect
from roadpulse.plans import gateway, model, reports
from roadpulse.sources import store
from roadpulse.streaming import alarm
from tests.rows import bodies, full, records

COPIES_EXCHANGED = re.compile(r"Exchange hashpartitioning\([^)]*window_start_ms")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def body(session, *readings):
    return {"sessionId": session, "deviceId": "d1", "payload": list(readings)}


def test_hourly_sessions_keep_one_sketch_for_each_hour(spark, tmp_path):
    posted = [(1, 0, "application/json", body("a")), (1, 0, "application/json", body("a")),
              (2, 10, "application/json", body("b")), (3, 3_600_000, "application/json", body("a"))]
    bodies(spark, posted).write.parquet(f"{tmp_path}/posted_bodies.parquet")
    hourly = gateway.active_sessions_hourly(spark, str(tmp_path))
    assert [(r.bodies, r.sessions) for r in hourly.orderBy("hour_start").collect()] == [(2, 2), (1, 1)]
    sketches = [line for line in physical_plan(hourly).splitlines() if "approx_count_distinct" in line]
    assert sketches and not any(re.search(r"keys=\[[^\]]*post_id", line) for line in sketches)


def readings(spark, folder):
    posted = [(i, i * 700, "application/json", body("a", {
        "name": "location", "time": i * 700_000_000, "values": {"latitude": 50.0, "longitude": 14.0 + i / 1000}}))
        for i in range(200)]
    bodies(spark, posted).write.parquet(f"{folder}/posted_bodies.parquet")
    return gateway.readings(spark, str(folder))


def test_detector_windows_exchange_rows_and_not_their_copies(spark):
    rows = spark.range(1000).select(
        F.concat(F.lit("a"), F.col("id") % 1).alias("key"), F.col("id").alias("rec_offset"), (F.col("id") * 130).alias("event_ms"),
        *[F.lit(9.0).alias(c) for c in ("x", "y", "z", "latitude", "longitude")])
    windows = detect.force_windows(rows)
    flagged = detect.flag_windows(detect.rule_predictions(rows))
    assert not any(COPIES_EXCHANGED.search(physical_plan(df)) for df in (windows, flagged))
    assert windows.agg(F.sum("rows")).first()[0] == 4 * 1000
    assert flagged.agg(F.sum("flagged_rows")).first()[0] == 5 * 1000


def test_trips_parse_the_bodies_once(spark, tmp_path):
    readings(spark, tmp_path)
    trips = reports.trip_log(spark, str(tmp_path))
    assert "received_ts" not in physical_plan(trips) and "posted_bodies" not in physical_plan(trips)
    assert [r.fixes for r in trips.collect()] == [200]


def test_metrics_stay_with_their_body(spark, tmp_path):
    nested = {"name": "n", "time": 5, "values": {"a": [1, {"b": 2.5}], "c": {}, "d": "text"}, "a_b": 3, "a": {"b": 4}}
    bodies(spark, [(1, 0, "application/json", body("a", nested))]).write.parquet(f"{tmp_path}/posted_bodies.parquet")
    metrics = gateway.agent_metrics(spark, str(tmp_path))
    assert physical_plan(metrics).count("Exchange") == 1
    assert [r.fields for r in metrics.collect()] == [{"values_a_0": 1.0, "values_a_1_b": 2.5, "a_b": 3.0}]


def test_no_task_sorts_the_leaves_of_many_metrics(spark, tmp_path):
    elements = [{"name": "n", "time": 5, "a_b": "text", "a": {"b": 4}}, {"time": 6, "x": 1, "a": {"b_c": 2}, "a_b": {"c": 3}},
                {"name": None, "time": 7, "b": [True, None, "1"], "c": {}}, {"name": "no time", "x": 1}, None, 8]
    posted = [(1, 0, "application/json", body("a", *elements)), (1, 0, "application/json", body("a", *elements)),
              (2, 0, None, None), (3, 0, "application/json", body("a")), (4, 0, "application/json", "[]")]
    bodies(spark, posted).write.parquet(f"{tmp_path}/posted_bodies.parquet")
    metrics = gateway.agent_metrics(spark, str(tmp_path))
    plan = physical_plan(metrics)
    assert plan.count("Sort [") == 1 and "Window" not in plan and "collect_list" not in plan
    assert [(r.post_id, r.position, r.tags, r.fields, r.timestamp) for r in metrics.orderBy("position").collect()] == [
        (1, 0, {"name": "n"}, {"a_b": 4.0}, 5), (1, 1, {}, {"a_b_c": 2.0, "x": 1.0}, 6)]


def test_agreement_of_detectors_decodes_the_frames_once(spark, tmp_path):
    records(spark, [(i, "a", i * 100, full(i * 100, 20.0, 10.0, 0.0)) for i in range(50)]).write.parquet(
        f"{tmp_path}/frame_records.parquet")
    spark.range(200).selectExpr(
        "id sample_id", "timestamp_millis(id) sample_time", "'a' session_id", "'d' device_id",
        "if(id % 2 = 0, 20D, 1D) accel_x", "if(id % 2 = 0, 10D, 1D) accel_y", "0D accel_z",
        "id % 2 = 0 crash").write.parquet(f"{tmp_path}/crash_samples.parquet")
    agreement = model.detector_agreement(spark, str(tmp_path), model_dir=f"{tmp_path}/tree")
    assert "frame_records" not in physical_plan(agreement)
    assert [(r.key, r.threshold_alerts, r.matched) for r in agreement.collect()] == [("a", 2, 2)]


def test_live_windows_exchange_rows_and_not_their_copies(spark):
    rows = spark.range(100).select(
        F.concat(F.lit("a"), F.col("id") % 1).alias("key"), F.col("id").alias("seq"), (F.col("id") * 1300).alias("time_ms"),
        F.lit(None).cast("bigint").alias("before"), F.col("id").alias("timestamp"), F.lit("d").alias("deviceId"),
        F.expr("map('c-x', named_struct('seq', id, 'kind', 'number', 'number', 1.0D, 'text', string(null)))").alias("channels"),
        F.lit(1).cast("bigint").alias("rows"), F.lit(1.0).alias("force_sum"), F.lit(0).cast("bigint").alias("flagged"),
        F.lit(50.0).alias("latitude"), F.lit(14.0).alias("longitude"))
    for job in (alarm.ALIGN, alarm.THRESHOLD, alarm.MODEL):
        windows = job.advance(rows, spark.createDataFrame([], job.state_schema))
        merged = physical_plan(windows.drop("clock", "closed"))
        assert not re.search(r"Exchange hashpartitioning\(key#\d+, (_block#\d+L?, )?window_start_ms", merged)
        assert windows.count() == windows.select("key", "window_start_ms").distinct().count() > 0


def test_the_alarm_exchanges_parsed_bodies_without_their_text(spark, tmp_path, monkeypatch):
    readings(spark, tmp_path)
    plans, commit = [], store.commit

    def watched(rows, root, *args):
        plans.append((root, physical_plan(rows)))
        return commit(rows, root, *args)
    monkeypatch.setattr(store, "commit", watched)
    alarm.sensor_table_stream(spark, f"{tmp_path}/posted_bodies.parquet", f"{tmp_path}/out",
                              f"{tmp_path}/checkpoint").awaitTermination()
    aligned = [plan for root, plan in plans if root.endswith("/aligned")]
    assert aligned and not any("to_json" in plan for plan in aligned)


def test_joins_with_an_empty_store_exchange_nothing(spark, tmp_path):
    known = store.read_store(spark, f"{tmp_path}/none", "key STRING, clock BIGINT")
    joined = spark.range(10).selectExpr("string(id) key").join(known, "key", "left")
    assert "Exchange" not in physical_plan(joined)
    assert joined.where("clock IS NULL").count() == 10
