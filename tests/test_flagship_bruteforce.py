"""Raw bodies to aligned rows to alerts, recomputed in plain Python."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadpulse.operators.decode import DECLARED_CHANNELS
from roadpulse.plans import gateway as Gp
from tests.compare import data_dir
from tests.test_gateway_bruteforce import expected_ingest


def _received_ms(folder):
    rows = pq.read_table(os.path.join(folder, "posted_bodies.parquet")).to_pylist()
    out = {}
    for r in rows:
        ts = r["received_ts"]
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        out.setdefault(r["post_id"], micros // 1000)
    return out


def aligned_rows(folder):
    ingest = expected_ingest(folder)
    received = _received_ms(folder)
    windows = defaultdict(dict)
    for pid in sorted(ingest):
        accepted, _, key, doc = ingest[pid]
        if not accepted or key is None or not isinstance(doc.get("payload"), list):
            continue
        ms = received[pid]
        first = ms - ms % 250 - 4750
        for pos, e in enumerate(doc["payload"]):
            if not (isinstance(e, dict) and isinstance(e.get("name"), str)
                    and isinstance(e.get("values"), dict)):
                continue
            t = e.get("time")
            t = t if isinstance(t, int) and not isinstance(t, bool) else None
            update = {"timestamp": t}
            for member, v in e["values"].items():
                channel = f"{e['name']}-{member}"
                if channel in DECLARED_CHANNELS:
                    number = v if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                    update[channel] = None if number is None else float(number)
            for s in range(first, ms + 1, 250):
                windows[(key, s)].update(update)
    return windows


def alerts_from(windows):
    rows = []
    for (key, s), w in windows.items():
        ts = w.get("timestamp")
        vals = [w.get(c) for c in ("accelerometer-x", "accelerometer-y", "accelerometer-z",
                                   "location-latitude", "location-longitude")]
        if ts is None or any(v is None for v in vals):
            continue
        rows.append((key, s, ts // 1_000_000, vals))
    force = defaultdict(lambda: [0.0, 0, None, None])
    for key, order, event_ms, (x, y, z, lat, lon) in rows:
        base = event_ms - event_ms % 250
        for k in range(4):
            w = force[(key, base - 250 * k)]
            w[0] += abs(x) + abs(y) + abs(z)
            w[1] += 1
            if w[2] is None or order > w[2]:
                w[2], w[3] = order, (lat, lon)
    firsts = {}
    for (key, s), (total, n, _, pos) in force.items():
        if total / n > 25:
            b = (key, s // 60000)
            if b not in firsts or s < firsts[b][0]:
                firsts[b] = (s, pos)
    return {(key, s + 1000): pos for (key, _), (s, pos) in firsts.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bodies_to_alerts(spark, which):
    folder = data_dir(which)
    windows = aligned_rows(folder)
    got = {(r.key, r.window_start_ms): r for r in Gp.sensor_table(spark, folder).collect()}
    assert set(got) == set(windows)
    for k, w in windows.items():
        r = got[k]
        assert r.timestamp == w.get("timestamp"), k
        for c in DECLARED_CHANNELS:
            assert r[c] == w.get(c), (k, c)
    want = alerts_from(windows)
    alerts = {(r.key, r.alert_ms): (r.latitude, r.longitude)
              for r in Gp.crashes_from_bodies(spark, folder).collect()}
    assert set(alerts) == set(want)
    for k, pos in want.items():
        assert all(math.isclose(a, b) for a, b in zip(alerts[k], pos)), k


def test_stage_counts_follow_the_chain(spark):
    folder = data_dir("sf0.01")
    counts = {r.stage: r.rows for r in Gp.stage_counts(spark, folder).collect()}
    assert list(counts) == ["bodies", "accepted", "readings", "aligned_rows",
                            "detector_rows", "force_windows", "candidates", "alerts"]
    assert counts["accepted"] <= counts["bodies"]
    assert counts["detector_rows"] <= counts["aligned_rows"]
    assert counts["alerts"] <= counts["candidates"] <= counts["force_windows"]
    assert counts["alerts"] == len(alerts_from(aligned_rows(folder)))
    assert counts["bodies"] == len(expected_ingest(folder))
