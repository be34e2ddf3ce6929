"""Trips of phones from their position readings, and speeds around alerts.

One phone may send a large share of all rows, so nothing here orders a whole
phone in one task: the ordered steps work on blocks of time
(``operators.scan``), and everything else is grouped with partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J
from roadpulse.functions.time import NS_PER_S, idiv
from roadpulse.operators.scan import carry_forward, running_max_before

EARTH_RADIUS_M = 6_371_000.0
BLOCK_NS = 3600 * NS_PER_S


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere in metres (haversine form, exact for short hops)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = (F.sin(half_lat) * F.sin(half_lat)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) * F.sin(half_lon))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def position_fixes(readings: DataFrame) -> DataFrame:
    """Valid positions of ``envelope_readings``, one per key, device and time.

    A fix needs latitude and longitude as numbers within their ranges. Of fixes
    at the same time the one that arrived last counts. ``speed`` is NULL
    unless it is a number and not negative.
    """
    located = readings.where((F.col("name") == "location") & F.col("key").isNotNull()
                             & F.col("time").isNotNull())
    staged = located.select(
        "key", "deviceId", "time", "post_id", "position",
        *[F.col("values")[m].alias(f"_{m}") for m in ("latitude", "longitude", "speed")])
    typed = staged.select(
        "key", "deviceId", "time", "post_id", "position",
        *[F.when(J.json_kind(f"_{m}").isin("integer", "number"),
                 F.try_variant_get(f"_{m}", "$", "double")).alias(m)
          for m in ("latitude", "longitude", "speed")])
    valid = typed.where(F.col("latitude").between(-90, 90)
                        & F.col("longitude").between(-180, 180))
    last = F.max(F.struct("post_id", "position", "latitude", "longitude",
                          F.when(F.col("speed") >= 0, F.col("speed")).alias("speed")))
    return valid.groupBy("key", "deviceId", "time").agg(last.alias("f")).select(
        "key", "deviceId", "time", "f.latitude", "f.longitude", "f.speed")


def trip_log(fixes: DataFrame, gap_s: int = 120, block_ns: int = BLOCK_NS) -> DataFrame:
    """One row per trip: start, end, fixes, distance driven and top speed.

    A fix more than ``gap_s`` after the phone's previous one starts a new trip.
    """
    rows = fixes.select(F.struct("key", "deviceId").alias("phone"), "time", "speed",
                        F.struct("time", "latitude", "longitude").alias("fix"))
    # Times are unique per phone, so the largest earlier fix is the previous one.
    moved = running_max_before(rows, "phone", "time", "fix", out="before", block_size=block_ns)
    starts = F.col("before").isNull() | (
        F.col("time") - F.col("before.time") > F.lit(gap_s * NS_PER_S))
    step = great_circle_m(F.col("before.latitude"), F.col("before.longitude"),
                          F.col("fix.latitude"), F.col("fix.longitude"))
    steps = moved.select("phone", "time", "speed", F.when(starts, F.col("time")).alias("start_ns"),
                         F.when(starts, 0.0).otherwise(step).alias("step_m"))
    trips = carry_forward(steps, "phone", "time", ["start_ns"], suffix="_trip",
                          block_size=block_ns)
    return trips.groupBy("phone", "start_ns_trip").agg(
        F.max("time").alias("end_ns"), F.count(F.lit(1)).alias("fixes"),
        F.sum("step_m").alias("distance_m"), F.max("speed").alias("top_speed")).select(
        "phone.key", "phone.deviceId", F.col("start_ns_trip").alias("start_ns"), "end_ns",
        "fixes", "distance_m", "top_speed")


def alert_aftermath(alerts: DataFrame, frames: DataFrame, span_ms: int = 60_000) -> DataFrame:
    """Per alert, the latest known speed in the span before and after it.

    Alerts, few and apart, are copied to the three periods of ``span_ms`` that
    their spans touch; each frame then meets them by key and its own period, so
    a busy phone's frames spread over its periods.
    """
    a = alerts.select("rec_offset", "key", "alert_ms")
    near = a.withColumn("_period", F.explode(F.sequence(
        idiv(F.col("alert_ms") - F.lit(span_ms), span_ms),
        idiv(F.col("alert_ms") + F.lit(span_ms), span_ms))))
    f = frames.where(F.col("rec_key").isNotNull() & F.col("event_ms").isNotNull()).select(
        F.col("rec_key").alias("key"), idiv("event_ms", span_ms).alias("_period"), "event_ms",
        F.col("rec_offset").alias("_offset"),
        F.when(F.col("location-speed") >= 0, F.col("location-speed")).alias("speed"))
    joined = near.join(f, ["key", "_period"], "left")
    before = F.col("event_ms").between(F.col("alert_ms") - F.lit(span_ms), F.col("alert_ms"))
    after = (F.col("event_ms") > F.col("alert_ms")) & (
        F.col("event_ms") <= F.col("alert_ms") + F.lit(span_ms))
    known = F.when(F.col("speed").isNotNull(), F.struct("event_ms", "_offset", "speed"))
    return joined.groupBy("rec_offset", "key", "alert_ms").agg(
        F.max(F.when(before, known)).alias("_before"), F.max(F.when(after, known)).alias("_after"),
        F.count_if(after).alias("frames_after")).select(
        "rec_offset", "key", "alert_ms", F.col("_before.speed").alias("speed_before"),
        F.col("_after.speed").alias("speed_after"), "frames_after")
