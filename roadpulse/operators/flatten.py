"""Flatten JSON documents of any depth into their paths and leaves.

Each document is walked one level at a time within its own row, so nothing
is exchanged or sorted across documents, however deep the nesting. Paths
join member names and 0-based array indexes with a separator; empty objects
and arrays produce nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import json as J


def flatten_leaves(df: DataFrame, id_cols: list[str], doc_col: str,
                   sep: str = "_", skip_top: tuple[str, ...] = ()) -> DataFrame:
    """All scalar leaves of ``doc_col`` with their paths, one row per document.

    Returns ``id_cols`` and ``leaves``, an array of ``path``, ``parts`` (the
    path components), ``depth`` and ``v`` (the leaf as VARIANT). Top-level
    members named in ``skip_top`` are left out.
    """
    top = F.coalesce(_children(F.col(doc_col), F.array().cast("array<string>"), skip_top), _nodes())
    # no document is deeper than the number of its brackets
    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(doc_col), F.lit(r"[\[{]")))
    found = F.aggregate(levels, F.struct(_nodes().alias("leaves"), top.alias("open")), _walk_level,
                        lambda state: state.leaves)
    return df.select(*id_cols, F.transform(found, lambda leaf: F.struct(
        F.array_join(leaf.parts, sep).alias("path"), leaf.parts.alias("parts"),
        F.size(leaf.parts).alias("depth"), leaf.v.alias("v"))).alias("leaves"))


def _nodes() -> Column:
    """No nodes: a node is a value and the path to it."""
    return F.array().cast("array<struct<parts: array<string>, v: variant>>")


def _children(v: Column, parts: Column, skip: tuple[str, ...] = ()) -> Column:
    """The members or items of a value with their paths; NULL for a scalar."""
    def node(name, value):
        return F.struct(F.concat(parts, F.array(name)).alias("parts"), value.alias("v"))
    members = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    if skip:
        members = F.filter(members, lambda m: ~m.key.isin(*skip))
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(F.transform(members, lambda m: node(m.key, m.value)),
                      F.transform(items, lambda x, i: node(i.cast("string"), x)))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walk_level(state: Column, _: Column) -> Column:
    """Move the open nodes that are scalars to the leaves and open the others."""
    opened = F.transform(state.open, lambda n: F.struct(
        n.alias("node"), _children(n.v, n.parts).alias("children")))
    step = _once(opened, lambda nodes: F.struct(
        F.concat(state.leaves, F.transform(F.filter(nodes, lambda n: n.children.isNull()),
                                           lambda n: n.node)).alias("leaves"),
        F.flatten(F.transform(F.filter(nodes, lambda n: n.children.isNotNull()),
                              lambda n: n.children)).alias("open")))
    return F.when(F.size(state.open) == 0, state).otherwise(step)


def resolve_paths(documents: DataFrame) -> DataFrame:
    """Keep one of the ``leaves`` per path: fewer components win, then smaller components.

    Two leaves share a path when a member name holds the separator (member
    'a_b' next to 'a' then 'b'). The leaves that stay are in the order of their paths.
    """
    def first_of_each_path(leaves: Column) -> Column:
        ranked = F.array_sort(F.transform(leaves, lambda leaf, i: F.struct(
            leaf.path.alias("path"), leaf.depth.alias("depth"), leaf.parts.alias("parts"), i.alias("place"))))
        return _once(ranked, lambda order: F.transform(
            F.filter(order, lambda leaf, i: ~leaf.path.eqNullSafe(F.get(order, i - 1).path)),
            lambda leaf: F.get(leaves, leaf.place)))
    return documents.withColumn("leaves", _once(F.col("leaves"), first_of_each_path))


def leaf_columns(leaves: DataFrame) -> DataFrame:
    """Add kind ('string', 'number', 'boolean', 'null'), text and number."""
    kinded = J.with_kind(leaves, "v", "_kind")
    return kinded.withColumn(
        "kind", F.when(F.col("_kind").isin("integer", "number"), "number")
        .otherwise(F.col("_kind"))
    ).withColumn(
        "text", F.when(F.col("_kind") == "string", F.try_variant_get("v", "$", "string"))
        .when(F.col("_kind") == "boolean",
              F.when(F.try_variant_get("v", "$", "boolean"), "true").otherwise("false"))
    ).withColumn(
        "number", F.when(F.col("kind") == "number", F.try_variant_get("v", "$", "double"))
    ).drop("_kind")


def flatten_documents(docs: DataFrame, id_cols: list[str], doc_col: str,
                      sep: str = "_") -> DataFrame:
    """Path and leaf rows of each document; the shallowest path wins a clash."""
    documents = resolve_paths(flatten_leaves(docs, id_cols, doc_col, sep))
    # for ``inline``, Spark would flatten all documents once more to leave out empty ones
    leaves = documents.select(*id_cols, F.inline_outer("leaves")).where(F.col("path").isNotNull())
    return leaf_columns(leaves).select(*id_cols, "path", "kind", "text", "number")
