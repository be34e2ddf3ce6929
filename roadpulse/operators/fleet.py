"""The fleet console's data logic as table jobs.

Telemetry rows are decoded frames with a key and an accelerometer-x value.
State, trails and charts are per vehicle (session key) in arrival order
(rec_offset). Latest values are aggregates (``max_by`` over the arrival
order), which combine on the map side; carried-forward trails use the
blocked scans of ``roadpulse.operators.scan`` so a busy vehicle never
becomes a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J
from roadpulse.operators.scan import carry_forward

# Console field -> frame channel.
STATE_FIELDS = {
    "latitude": "location-latitude",
    "longitude": "location-longitude",
    "altitude": "location-altitude",
    "heading": "location-heading",
    "speed": "location-speed",
    "batteryLevel": "battery-batteryLevel",
    "accuracy": "location-horizontalAccuracy",
}
ACCEL_AXES = ["accelerometer-x", "accelerometer-y", "accelerometer-z"]


def _valid(c: str, zero_is_missing: bool):
    ok = F.col(c).isNotNull()
    if zero_is_missing:
        ok = ok & (F.col(c) != 0)
    return ok


def telemetry_rows(frames: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Frames the console treats as telemetry: a key and accelerometer-x.

    With ``zero_is_missing`` a zero accelerometer-x is not telemetry, as in
    the browser console where zero is falsy.
    """
    return frames.where(F.col("rec_key").isNotNull()
                        & _valid("accelerometer-x", zero_is_missing))


def vehicle_state(telemetry: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Latest value of each field per vehicle, each on its own.

    A later null (or zero, with ``zero_is_missing``) never erases a value.
    ``lastPosition`` is the event time of the vehicle's last telemetry row
    once a latitude and a longitude have both been seen.
    """
    aggs = []
    for name, c in STATE_FIELDS.items():
        order = F.when(_valid(c, zero_is_missing), F.col("rec_offset"))
        aggs.append(F.max_by(c, order).alias(name))
    aggs += [
        F.max(F.when(_valid("location-latitude", zero_is_missing), F.lit(1))).alias("_lat"),
        F.max(F.when(_valid("location-longitude", zero_is_missing), F.lit(1))).alias("_lon"),
        F.max_by("event_ms", "rec_offset").alias("_last_ms"),
    ]
    state = telemetry.groupBy(F.col("rec_key").alias("name")).agg(*aggs)
    last_position = F.when(F.col("_lat").isNotNull() & F.col("_lon").isNotNull(),
                           F.timestamp_millis("_last_ms"))
    return state.select("name", *STATE_FIELDS, last_position.alias("lastPosition"))


def vehicle_trail(telemetry: DataFrame) -> DataFrame:
    """One trail point per telemetry row once both coordinates are known."""
    rows = telemetry.select(
        F.col("rec_key").alias("key"), "rec_offset", "event_ms",
        F.col("location-latitude").alias("lat"),
        F.col("location-longitude").alias("lon"))
    carried = carry_forward(rows, "key", "rec_offset", ["lat", "lon"])
    return carried.where(F.col("lat_carried").isNotNull()
                         & F.col("lon_carried").isNotNull()).select(
        "key", "rec_offset", F.col("event_ms").alias("point_ms"),
        F.col("lat_carried").alias("latitude"),
        F.col("lon_carried").alias("longitude"))


def vehicle_roster(telemetry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct vehicles on either feed and the one selected by default.

    The default is the vehicle whose first telemetry came first (ties to
    the smaller key); it is one value, found by an aggregate.
    """
    t = telemetry.groupBy(F.col("rec_key").alias("key")).agg(
        F.min("record_ts").alias("first_telemetry_ts"),
        F.count(F.lit(1)).alias("telemetry_rows"))
    a = alerts.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("alerts"))
    roster = t.join(a, "key", "full_outer").select(
        "key", "first_telemetry_ts",
        F.coalesce("telemetry_rows", F.lit(0)).cast("bigint").alias("telemetry_rows"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"))
    first = t.agg(F.min_by("key", F.struct("first_telemetry_ts", "key"))).first()[0]
    is_default = F.coalesce(F.col("key") == F.lit(first), F.lit(False)) \
        if first is not None else F.lit(False)
    return roster.withColumn("is_default", is_default)


def accelerometer_chart(telemetry: DataFrame, span_ms: int = 20_000) -> DataFrame:
    """Per vehicle, each axis point in the trailing span before its last row."""
    rows = telemetry.select(F.col("rec_key").alias("key"), "rec_offset", "event_ms",
                            *ACCEL_AXES)
    as_of = rows.groupBy("key").agg(F.max("event_ms").alias("_as_of"))
    recent = rows.join(as_of, "key").where(
        (F.col("event_ms") > F.col("_as_of") - F.lit(span_ms))
        & (F.col("event_ms") <= F.col("_as_of")))
    stacked = recent.select(
        "key", "rec_offset", "event_ms",
        F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value"))
                            for c in ACCEL_AXES])).alias("p"))
    return stacked.where(F.col("p.value").isNotNull()).select(
        "key", "rec_offset", F.col("p.channel").alias("channel"),
        F.col("event_ms").alias("point_ms"), F.col("p.value").alias("value"))


def relay_messages(records: DataFrame, source: str) -> DataFrame:
    """Records whose value is one JSON object, with member streamId set to the key."""
    staged = records.select(
        "rec_offset", "rec_key", "record_ts",
        J.parse_json_object(F.col("value")).alias("doc"))
    members = F.map_filter(F.try_variant_get("doc", "$", "map<string,variant>"),
                           lambda k, v: k != F.lit("streamId"))
    message = F.to_variant_object(F.map_concat(
        members, F.create_map(F.lit("streamId"), F.col("rec_key").cast("variant"))))
    relayed = staged.select(F.lit(source).alias("source"), "rec_offset",
                            F.col("rec_key").alias("streamId"), "record_ts",
                            F.when(F.col("doc").isNotNull(), F.to_json(message))
                            .alias("message"))
    return relayed.dropDuplicates(["rec_offset"]).where(F.col("message").isNotNull())


def console_relay(frame_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Both feeds as one console feed (UNION ALL), tagged with stream ids."""
    return relay_messages(frame_records, "frames").unionByName(
        relay_messages(alert_records, "alerts"))


def route_messages(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the relayed console feed into alerts and telemetry.

    A message is an alert when its member ``alert`` is set (an object) and
    telemetry when ``accelerometer-x`` is a non-zero number; the two tests
    are independent, so one message can be both or neither.
    """
    doc = F.try_parse_json("message")
    staged = feed.withColumn("_doc", doc)
    staged = staged.withColumn("_alert", J.member("_doc", "alert")).withColumn(
        "_x", J.member("_doc", "accelerometer-x"))
    staged = staged.withColumn("_alert_kind", F.schema_of_variant("_alert")).withColumn(
        "_x_kind", F.schema_of_variant("_x"))
    is_alert = F.coalesce(F.col("_alert_kind").startswith("OBJECT"), F.lit(False))
    x = F.when(F.col("_x_kind").isin(*J.NUMBER_SCHEMAS) | F.col("_x_kind").startswith("DECIMAL"),
               F.try_variant_get("_x", "$", "double"))
    is_telemetry = F.coalesce(x != 0, F.lit(False))
    drop = ["_doc", "_alert", "_x", "_alert_kind", "_x_kind"]
    return (staged.where(is_alert).drop(*drop), staged.where(is_telemetry).drop(*drop))


#: What the console lists of a vehicle's alerts: their number and the last one.
ALERT_SUMMARY = ["alert_count", "last_alert_offset", "last_alert_ms", "last_alert_title",
                 "last_alert_latitude", "last_alert_longitude"]


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per vehicle, how many alerts it had and the last to arrive."""
    last = F.struct("alert_ms", "title", F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
                    F.coalesce("longitude", F.lit(0.0)).alias("longitude"))
    found = alerts.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("name")).agg(
        F.count(F.lit(1)).alias("alert_count"), F.max("rec_offset").alias("last_alert_offset"),
        F.max_by(last, "rec_offset").alias("last"))
    return found.select("name", "alert_count", "last_alert_offset",
                        *[F.col(f"last.{c}").alias(f"last_alert_{n}") for c, n in (
                            ("alert_ms", "ms"), ("title", "title"), ("latitude", "latitude"),
                            ("longitude", "longitude"))])


def trail_summary(trail: DataFrame) -> DataFrame:
    """Per vehicle, how long its trail is and which record added the last point."""
    return trail.groupBy(F.col("key").alias("name")).agg(
        F.count(F.lit(1)).alias("trail_points"), F.max("rec_offset").alias("last_point_offset"))


def fleet_view(state: DataFrame, trail: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per vehicle: latest state, trail summary and alert summary.

    Either feed creates a vehicle (full outer join on the key); an alert
    never erases telemetry state. Whole trails and alert lists stay in
    their own tables (``vehicle_trail``, ``alert_history``) rather than
    being gathered into one row.
    """
    return joined_view(state.join(trail_summary(trail), "name", "left"), alert_summary(alerts))


def joined_view(vehicles: DataFrame, alerted: DataFrame) -> DataFrame:
    """The console's rows from both feeds' summaries."""
    none = F.lit(0)
    return vehicles.join(alerted, "name", "full_outer").select(
        "name", *STATE_FIELDS, "lastPosition",
        F.coalesce("trail_points", none).cast("bigint").alias("trail_points"), "last_point_offset",
        F.coalesce("alert_count", none).cast("bigint").alias("alert_count"), *ALERT_SUMMARY[1:])
