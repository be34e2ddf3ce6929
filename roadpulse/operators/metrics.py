"""The metrics agent's data steps: posted bodies to agent metrics to records.

A metric is one payload element: ``name`` becomes a tag, ``time`` (ns) the
timestamp, and every number reached through the element's other members
becomes a field keyed by its path (``values.x`` gives ``values_x``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J
from roadpulse.functions.time import idiv
from roadpulse.operators.flatten import flatten_leaves, resolve_paths
from roadpulse.operators.gateway import parse_bodies

METRIC_NAME = "http_listener_v2"
UNITS_NS = {"1ns": 1, "1us": 1_000, "1ms": 1_000_000, "1s": 1_000_000_000}


def payload_elements(bodies: DataFrame, distinct: bool = True) -> DataFrame:
    """Object elements of the ``payload`` array of bodies that are one JSON
    object (a byte-order mark is not allowed), with name and integer time.

    ``distinct`` drops bodies that landed twice; set it to False where that is done.
    """
    parsed = parse_bodies(bodies, strip_bom=False).select(
        "post_id", F.when(F.col("shape") == "object", F.col("doc")).alias("doc"))
    if distinct:
        parsed = parsed.dropDuplicates(["post_id"])
    # A body without ``doc`` has no elements. A filter would have Spark parse each body twice.
    elements = parsed.select(
        "post_id",
        F.posexplode(F.try_variant_get("doc", "$.payload", "array<variant>"))
        .alias("position", "element"))
    elements = elements.where(F.schema_of_variant("element").startswith("OBJECT"))
    typed = J.typed_members(
        elements, "element",
        {"name": ("name", "string"), "time": ("time", "bigint")},
        ["post_id", "position", "element"])
    return typed.where(F.col("time").isNotNull()).select(
        "post_id", F.col("position").cast("int").alias("position"),
        "name", "time", "element")


def agent_metrics(bodies: DataFrame, distinct: bool = True) -> DataFrame:
    """One metric per payload element with at least one numeric field.

    ``distinct`` is that of ``payload_elements``.

    An element's leaves stay in its row from the flattening to the fields,
    so no task sorts or groups the leaves of many elements.
    """
    ids = ["post_id", "position", "name", "time"]
    elements = flatten_leaves(payload_elements(bodies, distinct), ids, "element",
                              sep="_", skip_top=("name", "time"))
    kinded = J.with_kind(elements, "leaves.v", "kinds")
    numbers = F.filter(F.arrays_zip("leaves", "kinds"), lambda x: x.kinds.isin("integer", "number"))
    numeric = resolve_paths(kinded.select(*ids, numbers.leaves.alias("leaves")))
    by_path = F.map_from_entries(F.transform("leaves", lambda leaf: F.struct(
        leaf.path, F.try_variant_get(leaf.v, "$", "double"))))
    # as a generator's output, the fields are not computed again for the filter
    fields = numeric.select(*ids, F.explode_outer(F.array(by_path)).alias("fields")).where(F.size("fields") > 0)
    tags = F.when(F.col("name").isNotNull(),
                  F.create_map(F.lit("name"), F.col("name"))).otherwise(
        F.create_map().cast("map<string,string>"))
    return fields.select(
        "post_id", "position", F.lit(METRIC_NAME).alias("name"),
        tags.alias("tags"), "fields", F.col("time").alias("timestamp"))


def metric_records(metrics: DataFrame, prefix: str, topic: str, key: str,
                   unit: str = "1ns") -> DataFrame:
    """Metrics as JSON records for ``<prefix>-<topic>`` with a constant key.

    The message's timestamp is the metric time in ``unit`` (integer
    division of ns); the record time is the metric time in ms. A metric
    that cannot be encoded gets a NULL message and is counted by callers.
    """
    if unit not in UNITS_NS:
        raise ValueError(f"unit must be one of {sorted(UNITS_NS)}")
    message = F.to_json(F.struct(
        F.col("name").alias("name"), F.col("tags").alias("tags"),
        F.col("fields").alias("fields"),
        idiv("timestamp", UNITS_NS[unit]).alias("timestamp")))
    return metrics.select(
        "post_id", "position",
        F.lit(f"{prefix}-{topic}").alias("topic_name"),
        F.lit(key).alias("key"), message.alias("message"),
        idiv("timestamp", 1_000_000).alias("record_ms"))
