"""Metrics, relay, flattening, archive columns and line protocol against a
plain Python reading of the same records."""

import json
import math
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from roadpulse.plans import gateway as Gp
from roadpulse.plans import points as Pp
from tests.compare import data_dir


def _strict(text):
    def refuse(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=refuse)


def _objects(folder, table):
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["rec_offset"], r)
    out = {}
    for off, r in seen.items():
        try:
            doc = _strict(r["value"]) if r["value"] is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            out[off] = (r["rec_key"], doc)
    return out


def _leaves(value, parts=()):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from _leaves(v, parts + (k,))
    elif isinstance(value, list):
        for i, v in enumerate(value):
            yield from _leaves(v, parts + (str(i),))
    else:
        yield parts, value


def _resolve(leaves):
    best = {}
    for parts, v in leaves:
        path = "_".join(parts)
        rank = (len(parts), parts)
        if path not in best or rank < best[path][0]:
            best[path] = (rank, v)
    return {p: v for p, (_, v) in best.items()}


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_agent_metrics(spark, which):
    folder = data_dir(which)
    rows = pq.read_table(os.path.join(folder, "posted_bodies.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["post_id"], r)
    want = {}
    for pid, r in seen.items():
        try:
            doc = _strict(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("payload"), list):
            continue
        for pos, e in enumerate(doc["payload"]):
            if not isinstance(e, dict):
                continue
            t = e.get("time")
            if not (isinstance(t, int) and not isinstance(t, bool)):
                continue
            rest = {k: v for k, v in e.items() if k not in ("name", "time")}
            fields = {p: float(v) for p, v in _resolve(_leaves(rest)).items()
                      if _is_number(v)}
            if fields:
                tags = {"name": e["name"]} if isinstance(e.get("name"), str) else {}
                want[(pid, pos)] = (tags, fields, t)
    got = {(r.post_id, r.position): (dict(r.tags), dict(r.fields), r.timestamp)
           for r in Gp.agent_metrics(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (tags, fields, t) in want.items():
        g = got[k]
        assert g[0] == tags and g[2] == t, k
        assert set(g[1]) == set(fields), k
        assert all(math.isclose(g[1][f], fields[f], rel_tol=1e-15) for f in fields), k


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_line_protocol_text(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW series_points AS SELECT * FROM "
                f"read_parquet('{folder}/series_points.parquet')")
    points = con.execute(Pp.STORE_POINTS_SQL).fetchall()
    groups = {}
    for m, s, d, t, f, v, _ in points:
        groups.setdefault((m, s, d, t), []).append((f, v))

    def esc(text, chars):
        return "".join("\\" + c if c in chars else c for c in text)
    want = {}
    for (m, s, d, t), fields in groups.items():
        tags = "".join(f",{k}={esc(v, ',= ')}" for k, v in (("deviceId", d), ("sessionId", s))
                       if v is not None)
        body = ",".join(f"{esc(f, ',= ')}={repr(float(v))}" for f, v in sorted(fields))
        want[(m, s, d, t)] = f"{esc(m, ', ')}{tags} {body} {t}"
    got = {(r._measurement, r.sessionId, r.deviceId, r._time): r.line
           for r in Pp.export_line_protocol(spark, folder).collect()}
    assert got == want
