"""Builders for small landed tables used by the golden tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from roadpulse.sources.tables import SCHEMAS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def bodies(spark, rows):
    """rows: (post_id, received_ms, content_type, body text or dict)."""
    data = [(p, ts_ms(ms), ct, b if isinstance(b, str) or b is None else json.dumps(b))
            for p, ms, ct, b in rows]
    return spark.createDataFrame(data, SCHEMAS["posted_bodies"])


def records(spark, rows):
    """rows: (rec_offset, rec_key, record_ms, value text or dict)."""
    data = [(o, k, ts_ms(ms), v if isinstance(v, str) or v is None else json.dumps(v))
            for o, k, ms, v in rows]
    return spark.createDataFrame(data, SCHEMAS["frame_records"])


def frame(ts_ns, session="s1", device="d1", **channels):
    doc = {"timestamp": ts_ns, "sessionId": session, "deviceId": device}
    doc.update({k.replace("_", "-"): v for k, v in channels.items()})
    return doc


def full(ts_ms_value, x, y, z, lat=50.0, lon=14.0, session="s1"):
    """A frame carrying all five detector channels."""
    return {"timestamp": ts_ms_value * 1_000_000, "sessionId": session, "deviceId": "d1",
            "accelerometer-x": x, "accelerometer-y": y, "accelerometer-z": z,
            "location-latitude": lat, "location-longitude": lon}
