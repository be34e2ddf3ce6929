"""The relational archive: one typed column per top-level member, added as
new members appear, never dropped or retyped.

Column types follow the values seen: BIGINT when every non-null value is a
JSON integer, DOUBLE when numbers include a fraction or exponent, BOOLEAN,
STRING for strings, and STRING holding JSON text for objects, arrays or a
mix of kinds. Discovery is one aggregate per member name; the list of
names (the table's columns) is the only thing brought to the driver.

A column keeps the type and the encoding of its first batch. A later value
that the column cannot hold leaves NULL there, and the row's ``set_aside``
list keeps the member with its value as JSON text, so every record stays in
the table with all it said.

Members may be named like each other but for case, or like one of the
archive's own columns. Such a member is stored under a free name, and its true
name is kept in the column's metadata; ``read_archive`` restores it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import json as J

RESERVED = ("timestamp",)
FIXED_COLUMNS = ("timestamp", "__key", "sample_time_ns")
INTERNAL_COLUMNS = ("rec_offset", "set_aside", "batch_id")
# JSON is a STRING column that holds JSON text instead of plain strings.
SPARK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean",
               "STRING": "string", "JSON": "string"}
SET_ASIDE_TYPE = "array<struct<member:string,value:string>>"
LARGEST_EXACT = float(1 << 53)


class ArchiveColumn(NamedTuple):
    """A stored column: the member it holds, its name in the table, its type."""

    member: str
    name: str
    holds: str


def decode_values(records: DataFrame) -> DataFrame:
    """One row per rec_offset with ``doc``, NULL unless the value is one JSON object."""
    return records.select(
        "rec_offset", "rec_key", "record_ts", "value",
        J.parse_json_object(F.col("value")).alias("doc")).dropDuplicates(["rec_offset"])


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("doc").isNotNull()).drop("value")


def refused(decoded: DataFrame) -> DataFrame:
    """Records whose value is not one JSON object (the archive's quarantine)."""
    return decoded.where(F.col("doc").isNull()).drop("doc")


def object_records(records: DataFrame) -> DataFrame:
    """Records whose value is one JSON object, one per rec_offset, with ``doc``."""
    return accepted(decode_values(records))


def top_members(objects: DataFrame) -> DataFrame:
    """One row per record and top-level member: rec_offset, name, kind, v."""
    members = objects.select(
        "rec_offset",
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("name", "v"))
    return J.with_kind(members, "v", "kind")


def infer_columns(objects: DataFrame, with_flags: bool = False) -> DataFrame:
    """Columns the archive needs: name, column_type, first_kind, first_offset, records.

    ``with_flags`` adds ``all_strings``: every non-null value is a string.
    """
    m = top_members(objects).where(~F.col("name").isin(*RESERVED)
                                   & (F.col("kind") != "null"))
    agg = m.groupBy("name").agg(
        F.collect_set("kind").alias("_kinds"),
        F.min_by("kind", "rec_offset").alias("first_kind"),
        F.min("rec_offset").alias("first_offset"),
        F.count(F.lit(1)).alias("records"))
    kinds = F.col("_kinds")
    def only(*ks):
        return F.forall(kinds, lambda k: k.isin(*ks))
    column_type = (F.when(only("integer"), "BIGINT")
                   .when(only("integer", "number"), "DOUBLE")
                   .when(only("boolean"), "BOOLEAN")
                   .otherwise("STRING"))
    extra = [only("string").alias("all_strings")] if with_flags else []
    return agg.select("name", column_type.alias("column_type"), "first_kind",
                      "first_offset", "records", *extra)


def stored_columns(schema: T.StructType | None) -> list[ArchiveColumn]:
    """The member columns a stored table already has."""
    return [ArchiveColumn(f.metadata["member"], f.name, f.metadata["holds"])
            for f in (schema.fields if schema else []) if "member" in f.metadata]


def evolve_columns(existing: list[ArchiveColumn], columns: DataFrame) -> list[ArchiveColumn]:
    """The columns one batch writes: existing ones as they are, new ones added.

    ``columns`` comes from ``infer_columns`` with flags and is collected once
    per batch. A table's column is never renamed or retyped.
    """
    known = {c.member: c for c in existing}
    taken = {n.lower() for n in (*FIXED_COLUMNS, *INTERNAL_COLUMNS)}
    taken |= {c.name.lower() for c in existing}
    out = []
    for r in sorted(columns.select("name", "column_type", "all_strings").collect()):
        if r["name"] not in known:
            name, n = r["name"] or "_", 2
            while name.lower() in taken:
                name, n = f"{r['name']}_{n}", n + 1
            taken.add(name.lower())
            json_text = r["column_type"] == "STRING" and not r["all_strings"]
            known[r["name"]] = ArchiveColumn(
                r["name"], name, "JSON" if json_text else r["column_type"])
        out.append(known[r["name"]])
    return out


def typed_value(v: Column, kind: Column, holds: str) -> Column:
    """A member's value as its column holds it; NULL when it does not fit."""
    if holds == "BIGINT":
        number = F.try_variant_get(v, "$", "double")
        whole = (number == F.floor(number)) & (F.abs(number) <= LARGEST_EXACT)
        return F.when((kind == "integer") | ((kind == "number") & whole),
                      F.try_variant_get(v, "$", "bigint"))
    if holds == "DOUBLE":
        return F.when(kind.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
    if holds == "BOOLEAN":
        return F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
    if holds == "STRING":
        return F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    return F.when(kind != "null", F.to_json(v))


def archive_rows(objects: DataFrame, columns: list[ArchiveColumn]) -> DataFrame:
    """Rows for the archive: rec_offset, timestamp, __key, sample_time_ns, the
    member columns, and ``set_aside`` with the values that did not fit."""
    n = range(len(columns))
    base = objects.select(
        "rec_offset", "rec_key", "record_ts", J.member("doc", "timestamp").alias("_ts"),
        *[J.member("doc", c.member).alias(f"_m{i}") for i, c in enumerate(columns)])
    base = base.select("*", *[F.schema_of_variant(f"_m{i}").alias(f"_s{i}") for i in n])
    base = base.select("*", *[J.kind_of_schema(f"_s{i}", f"_m{i}").alias(f"_k{i}") for i in n])
    base = base.select("*", *[
        typed_value(F.col(f"_m{i}"), F.col(f"_k{i}"), c.holds)
        .cast(SPARK_TYPES[c.holds]).alias(f"_v{i}") for i, c in enumerate(columns)])
    unfit = [F.when((F.col(f"_k{i}") != "null") & F.col(f"_v{i}").isNull(),
                    F.struct(F.lit(c.member).alias("member"),
                             F.to_json(f"_m{i}").alias("value")))
             for i, c in enumerate(columns)]
    return base.select(
        "rec_offset", F.col("record_ts").alias("timestamp"), F.col("rec_key").alias("__key"),
        F.when(J.json_kind("_ts") == "integer", F.try_variant_get("_ts", "$", "bigint"))
        .alias("sample_time_ns"),
        *[F.col(f"_v{i}").alias(c.name, metadata={"member": c.member, "holds": c.holds})
          for i, c in enumerate(columns)],
        F.array_compact(F.array(*unfit)).cast(SET_ASIDE_TYPE).alias("set_aside"))


def append_batch(spark: SparkSession, objects: DataFrame, table_path: str,
                 batch_id: int) -> None:
    """Create or evolve the table, then write one batch of ``object_records``.

    The table is a Parquet folder with one partition per batch id, read
    with schema merging, so new columns appear as NULL in older batches.
    Writing a batch id again replaces that batch: replays add nothing. A
    batch without records still creates the table.
    """
    existing = stored_columns(read_archive_schema(spark, table_path))
    columns = evolve_columns(existing, infer_columns(objects, with_flags=True))
    archive_rows(objects, columns).write.mode("overwrite").parquet(
        f"{table_path}/batch_id={batch_id}")


def stored_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as stored, with its internal columns."""
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def read_archive_schema(spark: SparkSession, table_path: str) -> T.StructType | None:
    try:
        return stored_archive(spark, table_path).schema
    except AnalysisException as err:  # a missing folder means a new table
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """The archive's rows, each column named exactly as its member."""
    stored = stored_archive(spark, table_path)
    return stored.select(*[
        stored[f"`{f.name.replace('`', '``')}`"].alias(f.metadata.get("member", f.name))
        for f in stored.schema.fields if f.name not in INTERNAL_COLUMNS])


def set_aside_values(spark: SparkSession, table_path: str) -> DataFrame:
    """Values their column could not hold: rec_offset, member, value as JSON text."""
    return stored_archive(spark, table_path).select(
        "rec_offset", F.inline("set_aside"))
