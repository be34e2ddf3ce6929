"""The HTTP gateway's data step and the readings it carries.

Phones post bodies ``{"sessionId", "deviceId", "payload": [{"name", "time",
"values": {...}}]}``. The gateway keys each accepted body by its session and
quarantines the rest with the first failing test. Readings are the payload
elements; channels are ``<name>-<member>`` values of a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J

JSON_MEDIA = r"^application/([^/]+\+)?json\z"
WHITE = " \t\n\x0b\f\r"
BOM = "﻿"


def media_type(content_type) -> "F.Column":
    """Media type: text before any ';', trimmed, lower case."""
    return F.lower(F.trim(F.substring_index(content_type, ";", 1), F.lit(WHITE)))


def parse_bodies(bodies: DataFrame, strip_bom: bool = True) -> DataFrame:
    """Bodies with ``doc`` (VARIANT) and ``shape`` of the JSON text.

    One leading byte-order mark is removed first when ``strip_bom``.
    """
    text = F.col("body")
    if strip_bom:
        text = F.regexp_replace(text, "^" + BOM, "")
    staged = bodies.withColumn("_text", text)
    staged = staged.withColumn("_shape", J.text_shape("_text"))
    staged = staged.withColumn(
        "doc", F.when(F.col("_shape").isNotNull(), J.parse_json_exact("_text")))
    return staged.withColumn(
        "shape", F.when(F.col("doc").isNotNull(), F.col("_shape"))).drop("_text", "_shape")


def gateway_ingest(bodies: DataFrame) -> DataFrame:
    """Accept bodies as session-keyed records; quarantine the rest with a reason.

    Tests, in order: 'content_type' (application/json or application/*+json),
    'json' (exactly one JSON value after one leading byte-order mark),
    'not_object', 'no_session' (no member sessionId; a null passes). One row
    per post_id with ``doc`` kept for later steps.
    """
    parsed = parse_bodies(bodies)
    session = J.member("doc", "sessionId")
    parsed = parsed.withColumn("_session", F.when(F.col("shape") == "object", session))
    reason = (F.when(~F.coalesce(media_type(F.col("content_type")).rlike(JSON_MEDIA),
                                 F.lit(False)), "content_type")
              .when(F.col("doc").isNull(), "json")
              .when(F.col("shape") != "object", "not_object")
              .when(F.col("_session").isNull(), "no_session"))
    staged = parsed.withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull())
    typed = J.typed_members(
        staged.withColumn("_doc_ok", F.when(F.col("accepted"), F.col("doc"))),
        "_doc_ok", {"key": ("sessionId", "string")},
        ["post_id", "accepted", "reason", "received_ts", "_doc_ok"])
    # Parsing happens before the deduplicating aggregate and later filters
    # (on ``accepted``) sit above it, so each body is parsed once.
    return typed.select(
        "post_id", "accepted", "reason", "key",
        F.col("received_ts").alias("record_ts"),
        F.to_json("_doc_ok").alias("value"),
        F.col("_doc_ok").alias("doc")).dropDuplicates(["post_id"])


def gateway_records(ingested: DataFrame) -> DataFrame:
    """The public columns of ``gateway_ingest``."""
    return ingested.select("post_id", "accepted", "reason", "key", "record_ts", "value")


def envelope_readings(accepted: DataFrame) -> DataFrame:
    """One row per payload element that is an object with string ``name``
    and object ``values``.

    ``accepted`` holds post_id, key, record_ts and ``doc`` of accepted
    bodies. Keeps ``values`` (MAP<STRING, VARIANT>) for channel steps.
    """
    elements = J.typed_members(
        accepted, "doc", {"deviceId": ("deviceId", "string")},
        ["post_id", "key", "record_ts", "doc"])
    elements = elements.select(
        "post_id", "key", "record_ts", "deviceId",
        F.posexplode(F.try_variant_get("doc", "$.payload", "array<variant>"))
        .alias("position", "element"))
    elements = elements.withColumn("_kind", F.schema_of_variant("element")).where(
        F.col("_kind").startswith("OBJECT"))
    typed = J.typed_members(
        elements, "element",
        {"name": ("name", "string"), "time": ("time", "bigint")},
        ["post_id", "position", "key", "record_ts", "deviceId", "element"])
    typed = typed.withColumn("_values", J.member("element", "values"))
    typed = typed.withColumn(
        "values", F.try_variant_get("_values", "$", "map<string,variant>"))
    out = typed.where(F.col("name").isNotNull() & F.col("values").isNotNull()
                      & F.schema_of_variant("_values").startswith("OBJECT"))
    return out.select(
        "post_id", F.col("position").cast("int").alias("position"), "key",
        "deviceId", "name", "time", "record_ts",
        F.size("values").cast("int").alias("n_values"), "values")


def channel_values(exploded: DataFrame) -> DataFrame:
    """Add the channel of a reading's value ``v``, its kind, and its number or text."""
    kind = F.when(F.col("_kind").isin("integer", "number"), "number").otherwise(F.col("_kind"))
    text = (F.when(F.col("_kind") == "string", F.try_variant_get("v", "$", "string"))
            .when(F.col("_kind") == "boolean",
                  F.when(F.try_variant_get("v", "$", "boolean"), "true").otherwise("false"))
            .when(F.col("_kind").isin("object", "array"), F.to_json("v")))
    return J.with_kind(exploded, "v", "_kind").select(
        *[c for c in exploded.columns if c not in ("name", "member", "v")],
        F.concat(F.col("name"), F.lit("-"), F.col("member")).alias("channel"),
        kind.alias("kind"),
        F.when(kind == "number", F.try_variant_get("v", "$", "double")).alias("number"),
        text.alias("text"))


def reading_channels(readings: DataFrame) -> DataFrame:
    """Long form: one row per reading value, named '<name>-<member>'."""
    return channel_values(readings.select(
        "post_id", "position", "key", "time", "name",
        F.explode("values").alias("member", "v")))


def channel_inventory(channels: DataFrame) -> DataFrame:
    """Per channel: readings, sessions and the rows of each JSON kind."""
    def count_kind(*kinds):
        return F.count_if(F.col("kind").isin(*kinds)).cast("bigint")
    return channels.groupBy("channel").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("key").alias("sessions"),
        count_kind("number").alias("number_rows"),
        count_kind("string").alias("string_rows"),
        count_kind("boolean").alias("boolean_rows"),
        count_kind("null").alias("null_rows"),
        count_kind("object", "array").alias("nested_rows"),
        F.min("post_id").alias("first_post_id"))
