"""Decode topic records (frames and alerts) from JSON text.

A record is ``rec_offset, rec_key, record_ts, value``. Landing replays
(equal ``rec_offset``) count once. Values are parsed once into VARIANT and
the members the jobs need become typed columns; values that are not JSON
objects are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J
from roadpulse.functions.time import ns_to_ms, record_ms

# The channels the detectors and the fleet console read, as typed columns.
ACCELEROMETER = ["accelerometer-x", "accelerometer-y", "accelerometer-z"]
POSITION = ["location-latitude", "location-longitude"]
DECLARED_CHANNELS = [
    "accelerometer-x", "accelerometer-y", "accelerometer-z",
    "location-latitude", "location-longitude", "location-altitude",
    "location-speed", "location-heading", "location-horizontalAccuracy",
    "battery-batteryLevel",
]
DETECTOR_CHANNELS = ACCELEROMETER + POSITION


def record_doc(value: Column) -> Column:
    """The value parsed as exactly one JSON value (VARIANT), else NULL."""
    return J.parse_json_exact(value)


def record_reason(value: Column, doc: Column) -> Column:
    """Why a record is refused: 'null_value', 'json' or 'not_object'."""
    return (F.when(value.isNull(), "null_value")
            .when(doc.isNull(), "json")
            .when(~J.is_object(doc), "not_object"))


def decode_frames(records: DataFrame, keep_doc: bool = False,
                  distinct: bool = True) -> DataFrame:
    """Frame records whose value is a JSON object, with typed members.

    Columns: rec_offset, rec_key, record_ts, record_ms, timestamp (ns, when
    a JSON integer), event_ms (floor of timestamp / 10^6), sessionId and
    deviceId (when strings), and one DOUBLE column per declared channel
    holding the member when it is a JSON number. ``doc`` keeps the parsed
    object when asked for.
    """
    # Rows are filtered only after the deduplicating aggregate: a filter on the
    # parsed value below it would be pushed into the scan and parse every value twice.
    wanted = {"timestamp": ("timestamp", "bigint"),
              "sessionId": ("sessionId", "string"),
              "deviceId": ("deviceId", "string")}
    wanted.update({c: (c, "double") for c in DECLARED_CHANNELS})
    keep = ["rec_offset", "rec_key", "record_ts"]
    if keep_doc:
        parsed = records.select(*keep, J.parse_json_object(F.col("value")).alias("doc"))
        typed = J.typed_members(parsed, "doc", wanted, [*keep, "doc"]).withColumn(
            "_decoded", F.col("doc").isNotNull())
    else:
        typed = J.text_members(records, "value", wanted, keep, "_decoded")
    out = typed.select(
        "rec_offset", "rec_key", "record_ts",
        record_ms("record_ts").alias("record_ms"),
        "timestamp", ns_to_ms("timestamp").alias("event_ms"),
        "sessionId", "deviceId", *DECLARED_CHANNELS,
        *(["doc"] if keep_doc else []), "_decoded")
    if distinct:
        out = out.dropDuplicates(["rec_offset"])
    return out.where(F.col("_decoded")).drop("_decoded")


def frame_rejects(records: DataFrame) -> DataFrame:
    """Frame records refused by ``decode_frames``, with their reason."""
    doc = record_doc(F.col("value"))
    return (records.select("rec_offset", record_reason(F.col("value"), doc)
                           .alias("reason"))
            .dropDuplicates(["rec_offset"])
            .where(F.col("reason").isNotNull()))


def decode_alert_columns(records: DataFrame) -> DataFrame:
    """Every record with its alert members decoded and a reject reason.

    ``reason`` is NULL for an accepted alert, else 'null_value', 'json',
    'not_object' or 'no_alert' (no alert object, or a timestamp that is not
    a JSON integer).
    """
    doc = record_doc(F.col("value"))
    base = records.select("rec_offset", "rec_key", "record_ts",
                          F.col("value").isNull().alias("_null"),
                          doc.alias("doc"))
    base = base.select("*", J.is_object("doc").alias("_obj"),
                       J.member("doc", "alert").alias("_direct"),
                       J.path("doc", "$.value.alert.alert").alias("_wrapped"))
    base = base.select("*", J.is_object("_direct").alias("_use_direct"),
                       J.is_object("_wrapped").alias("_use_wrapped"))
    base = base.select(
        "rec_offset", "rec_key", "record_ts", "_null", "doc", "_obj",
        F.when(F.col("_obj") & F.col("_use_direct"), F.col("_direct"))
        .when(F.col("_obj") & F.col("_use_wrapped"), F.col("_wrapped")).alias("alert"),
        (~F.col("_use_direct") & F.col("_use_wrapped")).alias("wrapped"))
    base = base.select("*", J.member("alert", "location").alias("_loc"))
    base = base.select("*", F.when(J.is_object("_loc"), F.col("_loc")).alias("location"))
    wanted = {"title": ("title", "string"), "alert_id": ("id", "string"),
              "alert_ms": ("timestamp", "bigint")}
    keep = ["rec_offset", "rec_key", "record_ts", "_null", "doc", "_obj",
            "alert", "wrapped", "location"]
    typed = J.typed_members(base, "alert", wanted, keep)
    typed = J.typed_members(
        typed, "location",
        {"latitude": ("latitude", "double"), "longitude": ("longitude", "double")},
        keep + list(wanted))
    reason = (F.when(F.col("_null"), "null_value")
              .when(F.col("doc").isNull(), "json")
              .when(~F.col("_obj"), "not_object")
              .when(F.col("alert").isNull() | F.col("alert_ms").isNull(), "no_alert"))
    return typed.select(
        "rec_offset", F.col("rec_key").alias("key"), "record_ts", "title",
        "alert_id", "alert_ms", "latitude", "longitude",
        F.coalesce(F.col("wrapped"), F.lit(False)).alias("wrapped"),
        reason.alias("reason"))


def decode_alerts(records: DataFrame) -> DataFrame:
    """Alerts of both detector formats as flat rows, one per rec_offset.

    The alert is the member ``alert`` when it is an object, else
    ``value.alert.alert`` (the threshold detector's wrapped form).
    """
    cols = ["rec_offset", "key", "record_ts", "title", "alert_id", "alert_ms",
            "latitude", "longitude", "wrapped"]
    return (decode_alert_columns(records)
            .dropDuplicates(["rec_offset"])
            .where(F.col("reason").isNull())
            .select(*cols))


def alert_rejects(records: DataFrame) -> DataFrame:
    """Alert records refused by ``decode_alerts``, with their reason."""
    return (decode_alert_columns(records)
            .select("rec_offset", "reason")
            .dropDuplicates(["rec_offset"])
            .where(F.col("reason").isNotNull()))
