"""JSON column expressions on Spark's VARIANT type.

Text is parsed once with ``try_parse_json`` and members are read with
``variant_get``; both run inside the JVM. Kinds follow JSON, not Spark:
an integer is a number literal without fraction or exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_shape(text) -> Column:
    """What a JSON text holds, by its first character that is not blank.

    'object', 'array', 'string' or 'scalar'; NULL for blank text. It is right
    for every text that parses, and needs no walk through the parsed value.
    """
    first = F.substring(F.regexp_replace(_c(text), r"^[ \t\r\n]+", ""), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first != "", "scalar"))


def parse_json_exact(text) -> Column:
    """Parse text holding exactly one JSON value; NULL otherwise.

    Spark's parser ignores what follows the first value. Here the text is read as
    the first element of an array whose second one is the text's own hash: only
    if both are found, the text was one value. A JSON ``null`` document parses to
    a variant null, which is not SQL NULL.
    """
    text = _c(text)
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # the lambda's argument is parsed once, although it is read twice
    return F.get(F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark,
        F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def parse_json_object(text) -> Column:
    """Parse text that is exactly one JSON object; NULL otherwise."""
    return F.when(_c(text).rlike(r"^[ \t\r\n]*\{"), parse_json_exact(text))


def member(doc, name: str) -> Column:
    """A member of a JSON object as VARIANT; SQL NULL when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(_c(doc), f"$['{escaped}']", "variant")


def path(doc, json_path: str) -> Column:
    return F.try_variant_get(_c(doc), json_path, "variant")


_BIG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def kind_of_schema(s, v) -> Column:
    """JSON kind from the ``schema_of_variant`` string ``s`` of the value ``v``.

    One of 'null', 'boolean', 'string', 'integer', 'number', 'object',
    'array'. 'number' has a fraction or exponent. Spark stores ``1.0`` as
    DECIMAL(1,0), so a scale-0 decimal that fits a BIGINT came from a literal
    with a fraction; larger ones are big integers.
    """
    s = _c(s)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "STRING", "string")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(s.rlike(_BIG_INTEGER)
                  & F.try_variant_get(_c(v), "$", "bigint").isNull(), "integer")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("other"))


def json_kind(v) -> Column:
    """JSON kind of a VARIANT value (see ``kind_of_schema``); NULL when absent.

    Prefer ``with_kind`` on wide projections: it computes the schema
    string once per value.
    """
    return kind_of_schema(F.schema_of_variant(_c(v)), v)


def with_kind(df, v: str, out: str = "kind"):
    """Add ``out``, the JSON kind of VARIANT column ``v``, in two projections.

    For an array of VARIANTs, ``out`` has the kind of each of them.
    """
    schema, values = "_schema_" + out, F.col(v)
    if isinstance(df.select(values).schema[0].dataType, ArrayType):
        staged = df.withColumn(schema, F.transform(values, F.schema_of_variant))
        return staged.withColumn(out, F.zip_with(schema, values, kind_of_schema)).drop(schema)
    staged = df.withColumn(schema, F.schema_of_variant(values))
    return staged.withColumn(out, kind_of_schema(schema, v)).drop(schema)


#: Names of what ``text_members`` adds to an object, and of where refused texts go.
_MARK, _REFUSED = "_text_hash", "_refused_text"
NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def typed_members(df, doc: str, wanted: dict, keep: list) -> "DataFrame":
    """Read object members into typed columns, each member parsed once.

    ``wanted`` maps an output column to ``(member name, type)`` with type
    'double' (JSON numbers), 'bigint' (JSON integers) or 'string' (JSON
    strings); other kinds give NULL. Members are read in one projection
    and their Spark type names in the next, so every member is looked up
    once and the generated code stays small.
    """
    names = list(wanted)
    step1 = df.select(*keep, *[member(doc, wanted[n][0]).alias(f"_m{i}")
                               for i, n in enumerate(names)])
    step2 = step1.select(*keep, *[F.col(f"_m{i}") for i in range(len(names))],
                         *[F.schema_of_variant(f"_m{i}").alias(f"_s{i}")
                           for i in range(len(names))])
    out = []
    for i, n in enumerate(names):
        m, s, kind = F.col(f"_m{i}"), F.col(f"_s{i}"), wanted[n][1]
        if kind == "double":
            ok = s.isin(*NUMBER_SCHEMAS) | s.startswith("DECIMAL")
        elif kind == "bigint":
            ok = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        elif kind == "string":
            ok = s == "STRING"
        else:
            raise ValueError(f"unknown member type {kind}")
        out.append(F.when(ok, F.try_variant_get(m, "$", kind)).alias(n))
    return step2.select(*keep, *out)


def is_object(v) -> Column:
    return _c(v).isNotNull() & F.schema_of_variant(_c(v)).startswith("OBJECT")


def text_members(df, text: str, wanted: dict, keep: list, found: str) -> "DataFrame":
    """Read members of texts that are exactly one JSON object, with the results of ``typed_members``.

    ``found`` tells whether the text was one object; if not, all members are NULL.

    One pass over the text reads all members by their declared types. To see that
    nothing follows the object, the text's own hash is added as its last member. Texts
    with a member of another kind or blanks around the object, and those that are no
    object, are parsed into a VARIANT instead. ``inline`` keeps later filters from repeating the pass.
    """
    names = list(wanted)
    # a string member is read as VARIANT, since any value can be read as a string
    types = {"double": "DOUBLE", "bigint": "BIGINT", "string": "VARIANT"}
    members = [f"`{name}` {types[kind]}" for name, kind in wanted.values()]
    value = F.col(text)
    mark = F.xxhash64(value)
    body = F.when(value.startswith("{") & value.endswith("}"), F.substring(value, F.lit(1), F.length(value) - 1))
    read = F.from_json(
        F.concat(body, F.lit(f',"{_MARK}":'), mark.cast("string"), F.lit("}")),
        ", ".join([*members, f"`{_MARK}` BIGINT", f"`{_REFUSED}` STRING"]),
        {"columnNameOfCorruptRecord": _REFUSED, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    fields = [f"_r{i}" for i in range(len(names))]
    once = df.select(*keep, text, F.inline(F.array(read)).alias(*fields, "_mark", "_refused"))
    plain = F.col("_refused").isNull() & F.coalesce(F.col("_mark") == mark, F.lit(False))
    once = once.select(*keep, *fields, plain.alias("_plain"), F.when(~plain, parse_json_object(value)).alias("_doc"))
    both = typed_members(once, "_doc", wanted, [*keep, *fields, "_plain", "_doc"])
    out = []
    for n, field in zip(names, fields):
        quick = F.col(field)
        if wanted[n][1] == "double":
            quick = quick + F.lit(0.0)  # no negative zero, as in a VARIANT
        elif wanted[n][1] == "string":
            quick = F.when(F.schema_of_variant(quick) == "STRING", F.try_variant_get(quick, "$", "string"))
        out.append(F.when(F.col("_plain"), quick).otherwise(F.col(n)).alias(n))
    return both.select(*keep, *out, (F.col("_plain") | F.col("_doc").isNotNull()).alias(found))
