"""Reject counts, exact time text and the approximate reports, recomputed
in plain Python; approximate answers are checked against their error bounds."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
from roadpulse.plans import gateway as Gp
from roadpulse.plans import reports as Rp
from roadpulse.plans.detection import detector_rows
from tests.compare import data_dir
from tests.test_gateway_bruteforce import expected_ingest


def _records(folder, table):
    seen = {}
    for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
        seen.setdefault(r["rec_offset"], r)
    return seen


def _strict(text):
    def refuse(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=refuse)


def _record_reason(value):
    if value is None:
        return "null_value", None
    try:
        doc = _strict(value)
    except ValueError:
        return "json", None
    return (None, doc) if isinstance(doc, dict) else ("not_object", None)


def test_reject_summary_matches(spark):
    folder = data_dir("odd")
    want = defaultdict(list)
    for pid, (accepted, reason, _, _) in expected_ingest(folder).items():
        if not accepted:
            want[("posted_bodies", reason)].append(pid)
    for off, r in _records(folder, "frame_records").items():
        reason, _ = _record_reason(r["value"])
        if reason:
            want[("frame_records", reason)].append(off)
    for off, r in _records(folder, "alert_records").items():
        reason, doc = _record_reason(r["value"])
        if reason is None:
            alert = doc.get("alert")
            if not isinstance(alert, dict):
                inner = doc.get("value")
                inner = inner.get("alert") if isinstance(inner, dict) else None
                alert = inner.get("alert") if isinstance(inner, dict) else None
            ts = alert.get("timestamp") if isinstance(alert, dict) else None
            if not (isinstance(ts, int) and not isinstance(ts, bool)):
                reason = "no_alert"
        if reason:
            want[("alert_records", reason)].append(off)
    got = {(r.source, r.reason): (r.rejects, r.first_id)
           for r in Gp.reject_summary(spark, folder).collect()}
    assert got == {k: (len(v), min(v)) for k, v in want.items()}


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(k - target) for k in ranks) <= slack * n + 1e-9


def test_upload_delay_quantiles_within_bounds(spark):
    folder = data_dir("sf0.01")
    delays = defaultdict(list)
    for r in Gp.readings(spark, folder).where("time IS NOT NULL AND deviceId IS NOT NULL") \
            .groupBy("post_id", "deviceId").agg({"time": "max", "record_ts": "max"}).collect():
        ts = r["max(record_ts)"]
        ms = int(ts.timestamp()) * 1000 + ts.microsecond // 1000
        delays[r.deviceId].append(ms - r["max(time)"] // 1_000_000)
    got = {r.deviceId: r for r in Gp.upload_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for dev, vals in delays.items():
        r = got[dev]
        assert (r.bodies, r.max_ms) == (len(vals), max(vals))
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, v, 0.01), (dev, q)


def test_active_sessions_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(set)
    bodies = defaultdict(set)
    for r in Gp.ingested(spark, folder).where("accepted AND key IS NOT NULL").collect():
        hour = r.record_ts.replace(minute=0, second=0, microsecond=0)
        exact[hour].add(r.key)
        bodies[hour].add(r.post_id)
    got = {r.hour_start: r for r in Gp.active_sessions_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, keys in exact.items():
        assert got[h].bodies == len(bodies[h])
        n = len(keys)
        assert abs(got[h].sessions - n) <= (1 if n < 50 else 0.02 * n)


def test_force_quantiles_within_bounds(spark):
    folder = data_dir("sf0.01")
    forces = defaultdict(list)
    for r in detector_rows(spark, folder).collect():
        forces[r.deviceId].append(abs(r.x) + abs(r.y) + abs(r.z))
    got = {r.deviceId: r for r in Rp.force_quantiles(spark, folder).collect()}
    assert set(got) == set(forces)
    for dev, vals in forces.items():
        r = got[dev]
        assert (r.rows, r.over_25) == (len(vals), sum(v > 25 for v in vals))
        assert math.isclose(r.max_force, max(vals))
        for q, v in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(vals, q, v, 0.005), (dev, q)
