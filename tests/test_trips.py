"""Trips against a plain walk through each phone's fixes."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadpulse.functions.json import parse_json_exact
from roadpulse.operators import trips as Tr
from roadpulse.operators.gateway import envelope_readings
from roadpulse.plans.gateway import readings
from roadpulse.session import use_json_settings
from tests.compare import data_dir

S = 1_000_000_000


def number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def walk(rows, gap_s=120):
    """rows: (key, device, time, post_id, position, values) -> trips as a sorted list."""
    phones = defaultdict(dict)
    for key, device, time, post, position, v in sorted(rows, key=lambda r: r[3:5]):
        lat, lon = v.get("latitude"), v.get("longitude")
        if number(lat) and number(lon) and abs(lat) <= 90 and abs(lon) <= 180:
            phones[key, device][time] = (lat, lon, v.get("speed"))
    out = []
    for (key, device), fixes in phones.items():
        last = trip = None
        for time in sorted(fixes):
            lat, lon, speed = fixes[time]
            if last is None or time - last[0] > gap_s * S:
                trip = [key, device, time, time, 0, 0.0, None]
                out.append(trip)
            else:
                p, q = math.radians(last[1]), math.radians(lat)
                h = (math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q)
                     * math.sin(math.radians(lon - last[2]) / 2) ** 2)
                trip[5] += 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))
            trip[3], trip[4] = time, trip[4] + 1
            if number(speed) and speed >= 0:
                trip[6] = max(speed, trip[6] or 0)
            last = (time, lat, lon)
    return sorted(out, key=str)


def check(got, want):
    got = sorted((list(r) for r in got), key=str)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for g, w in zip(got, want):
        assert g[5] == pytest.approx(w[5], rel=1e-6, abs=1e-3)
        assert g[6] == w[6]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trips_of_the_landed_bodies(spark, which):
    r = readings(spark, data_dir(which)).where("name = 'location' AND key IS NOT NULL "
                                               "AND time IS NOT NULL")
    rows = [(x.key, x.deviceId, x.time, x.post_id, x.position, json.loads(x.v))
            for x in r.selectExpr("*", "to_json(values) v").drop("values").collect()]
    got = Tr.trip_log(Tr.position_fixes(readings(spark, data_dir(which)))).collect()
    assert got
    check(got, walk(rows))


def test_trips_cross_blocks_and_phones_without_device(spark):
    """Made-up readings: gaps of exactly and just over the limit, ties, odd values."""
    use_json_settings(spark)
    fix = {"latitude": 50.0, "longitude": 14.0, "speed": 3}
    times = [(0, fix), (120 * S, {**fix, "latitude": 50.01}), (240 * S + 1, fix),
             (241 * S, {**fix, "speed": -1}), (241 * S, {**fix, "speed": 9, "longitude": 14.5}),
             (300 * S, {**fix, "latitude": 91}), (320 * S, {**fix, "longitude": "14"}),
             (9000 * S, {**fix, "speed": None})]
    bodies, rows = [], []
    for post, device in enumerate(["d", None]):
        payload = [{"name": "location", "time": t, "values": v} for t, v in times]
        bodies.append((post, "k", json.dumps({"deviceId": device, "payload": payload})))
        rows += [("k", device, t, post, i, v) for i, (t, v) in enumerate(times)]
    docs = spark.createDataFrame(bodies, "post_id long, key string, body string").selectExpr(
        "*", "current_timestamp() record_ts").withColumn("doc", parse_json_exact("body"))
    fixes = Tr.position_fixes(envelope_readings(docs))
    for block_ns in (100 * S, Tr.BLOCK_NS):
        check(Tr.trip_log(fixes, block_ns=block_ns).collect(), walk(rows))
