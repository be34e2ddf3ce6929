"""The live crash alarm against plain loops over the same bodies. All bodies are made up for the test."""

import datetime as dt
import json
import random

import pytest

from roadpulse.streaming import alarm

BODIES = "post_id bigint, received_ts timestamp, content_type string, body string"
FAR = 10_000_000


def at(ms):
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def epoch(ms):
    return int(at(ms).timestamp() * 1000)


def made_up_bodies():
    """Sessions with late and repeated bodies, nulls, and channels nobody declared; one is busy."""
    pick = random.Random(4)
    rows = []
    for post_id in range(240):
        session = "busy" if post_id % 2 else f"s{pick.randrange(5)}"
        ms = post_id * 180 + pick.choice([0, 0, 0, -9000, -4000])
        payload = []
        for k in range(pick.randrange(4)):
            hard = pick.random() < .4
            values = {"x": pick.choice([1, 2.5, None]) if not hard else 30.0, "y": 1.5, "z": 0.25}
            payload.append({"name": "accelerometer", "time": (epoch(ms) + k) * 1_000_000, "values": values})
        payload.append({"name": "location", "time": pick.choice([None, epoch(ms) * 1_000_000]),
                        "values": {"latitude": post_id / 10, "longitude": 3.0}})
        payload.append({"name": pick.choice(["thermometer", "wifi"]), "time": epoch(ms) * 1_000_000,
                        "values": pick.choice([{}, {"new": pick.choice([7, "text", True, None, [1, 2]])}])})
        body = json.dumps({"sessionId": session, "deviceId": pick.choice(["a", None]), "payload": payload})
        rows.append((post_id, at(ms), "application/json", pick.choice([body] * 9 + ["broken"])))
    return rows


def value_of(v):
    if v is None:
        return "null", None, None
    if isinstance(v, bool):
        return "boolean", None, str(v).lower()
    if isinstance(v, (int, float)):
        return "number", float(v), None
    return ("string", None, v) if isinstance(v, str) else ("array", None, json.dumps(v, separators=(",", ":")))


def align(rows):
    """Aligned windows that close, and how many readings miss one."""
    clock, windows, late = {}, {}, 0
    for post_id, received, _, text in rows:
        if text == "broken":
            continue
        body = json.loads(text)
        key, t = body["sessionId"], int(received.timestamp() * 1000)
        for reading in body["payload"]:
            missed = False
            for start in range(t // 250 * 250 - 4750, t + 1, 250):
                if start + 5000 <= clock.get(key, -1):
                    missed = True
                    continue
                w = windows.setdefault((key, start), {"channels": {}})
                w["last"] = reading["time"], body["deviceId"]
                for member, v in reading["values"].items():
                    w["channels"][f"{reading['name']}-{member}"] = value_of(v)
            late += missed
            clock[key] = max(clock.get(key, -1), t)
    return {k: w for k, w in windows.items() if k[1] + 5000 <= clock[k[0]]}, late


def alerts_of(aligned):
    """First window per session and minute whose mean force is above 25."""
    clock, windows, alerts = {}, {}, {}
    axes = [f"accelerometer-{a}" for a in "xyz"] + ["location-latitude", "location-longitude"]
    for (key, start), w in sorted(aligned.items()):
        v = [w["channels"].get(c, ("", None))[1] for c in axes]
        if w["last"][0] is None or None in v:
            continue
        t = w["last"][0] // 1_000_000
        for s in range(t // 250 * 250 - 750, t + 1, 250):
            if s + 1000 > clock.get(key, -1):
                n, total, _ = windows.get((key, s), (0, 0, None))
                windows[key, s] = n + 1, total + sum(map(abs, v[:3])), v[3:]
        clock[key] = max(clock.get(key, -1), t)
    for (key, s), (n, total, place) in sorted(windows.items()):
        if s + 1000 <= clock[key] and total / n > 25:
            alerts.setdefault((key, s // 60_000), (key, s + 1000, *place))
    return sorted(alerts.values())


@pytest.mark.parametrize("cuts", [[0, 400], [0, 51, 130, 400]])
def test_alarm_equals_plain_loops(spark, tmp_path, cuts):
    rows = made_up_bodies()
    keys = sorted({"busy", *(f"s{k}" for k in range(5))})
    reading = {"name": "location", "time": None, "values": {}}
    # a much later body for each session closes its windows
    rows += [(1000 + k, at(FAR), "application/json", json.dumps({"sessionId": key, "deviceId": None, "payload": [reading]}))
             for k, key in enumerate(keys)]
    for a, b in zip(cuts, cuts[1:]):
        piece = rows[a:b]
        piece = piece + rows[max(0, a - 3):a] + piece[:2]  # landed twice, also across micro-batches
        spark.createDataFrame(piece, BODIES).repartition(2).write.mode("append").parquet(f"{tmp_path}/landing")
        alarm.sensor_table_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/bodies", f"{tmp_path}/c1").awaitTermination()
        alarm.aligned_alerts_stream(spark, f"{tmp_path}/bodies", f"{tmp_path}/alerts", f"{tmp_path}/c2").awaitTermination()
    want, late = align(rows)
    found = {(r.key, r.window_start_ms): {"last": (r.timestamp, r.deviceId),
                                          "channels": {c: tuple(v) for c, v in r.channels.items()}}
             for r in alarm.read_aligned(spark, f"{tmp_path}/bodies").collect()}
    assert len(want) > 500 and late > 20
    assert found == want
    # windows still open in the second stage have no alert yet
    assert sorted(tuple(r)[:4] for r in alarm.read_alerts(spark, f"{tmp_path}/alerts").collect()) == alerts_of(want) != []
    counts = dict(map(tuple, alarm.read_counts(spark, f"{tmp_path}/bodies", f"{tmp_path}/alerts").collect()))
    sound = [json.loads(r[3]) for r in rows if r[3] != "broken"]
    assert counts == {
        "bodies": len(rows), "accepted": len(sound), "readings": sum(len(b["payload"]) for b in sound),
        "late_readings": late, "aligned_rows": len(want), "alerts": len(alerts_of(want)),
        "detector_rows": counts["detector_rows"], "late_frames": counts["late_frames"]}
    records = alarm.store.read_store(spark, f"{tmp_path}/alerts/alerts", "key STRING, value STRING").collect()
    assert sorted((r.key, json.loads(r.value)["alert"]["timestamp"]) for r in records) == [a[:2] for a in alerts_of(want)]
