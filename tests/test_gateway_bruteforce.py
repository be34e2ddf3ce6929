"""Gateway, readings and channels against a plain Python reading of the
same bodies with the standard library's strict JSON parser."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from roadpulse.plans import gateway as Gp
from tests.compare import data_dir

MEDIA = re.compile(r"application/([^/]+\+)?json")


def _strict(text):
    def refuse(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=refuse)


def expected_ingest(folder):
    table = pq.read_table(os.path.join(folder, "posted_bodies.parquet")).to_pylist()
    seen = {}
    for row in table:
        seen.setdefault(row["post_id"], row)
    out = {}
    for pid, row in seen.items():
        ct, body = row["content_type"], row["body"]
        doc = None
        if ct is None or not MEDIA.fullmatch(ct.split(";")[0].strip().lower()):
            reason = "content_type"
        elif body is None:
            reason = "json"
        else:
            text = body[1:] if body.startswith("﻿") else body
            try:
                doc = _strict(text)
                reason = None if isinstance(doc, dict) and "sessionId" in doc else (
                    "not_object" if not isinstance(doc, dict) else "no_session")
            except ValueError:
                reason = "json"
        key = doc.get("sessionId") if reason is None else None
        out[pid] = (reason is None, reason, key if isinstance(key, str) else None,
                    doc if reason is None else None)
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_readings_and_channels_match_python_json(spark, which):
    folder = data_dir(which)
    want = expected_ingest(folder)
    got = {r.post_id: r for r in Gp.gateway_ingest(spark, folder).collect()}
    assert set(got) == set(want)
    for pid, (accepted, reason, key, doc) in want.items():
        r = got[pid]
        assert (r.accepted, r.reason, r.key) == (accepted, reason, key), pid
        if accepted:
            assert json.loads(r.value) == doc, pid

    readings, channels = {}, {}
    for pid, (accepted, _, key, doc) in want.items():
        if not accepted or not isinstance(doc.get("payload"), list):
            continue
        device = doc.get("deviceId") if isinstance(doc.get("deviceId"), str) else None
        for pos, e in enumerate(doc["payload"]):
            if not (isinstance(e, dict) and isinstance(e.get("name"), str)
                    and isinstance(e.get("values"), dict)):
                continue
            t = e.get("time") if _is_int(e.get("time")) else None
            readings[(pid, pos)] = (key, device, e["name"], t, len(e["values"]))
            for member, v in e["values"].items():
                k = _kind(v)
                channels[(pid, pos, f"{e['name']}-{member}")] = (
                    k, float(v) if k == "number" else None,
                    v if k == "string" else ("true" if v is True else "false")
                    if k == "boolean" else None)
    got_r = {(r.post_id, r.position): (r.key, r.deviceId, r.name, r.time, r.n_values)
             for r in Gp.envelope_readings(spark, folder).collect()}
    assert got_r == readings
    got_c = {(r.post_id, r.position, r.channel): (r.kind, r.number,
                                                  r.text if r.kind in ("string", "boolean")
                                                  else None)
             for r in Gp.reading_channels(spark, folder).collect()}
    assert set(got_c) == set(channels)
    for k, v in channels.items():
        g = got_c[k]
        assert g[0] == v[0] and g[2] == v[2], k
        assert (g[1] is None and v[1] is None) or math.isclose(g[1], v[1], rel_tol=1e-15), k
