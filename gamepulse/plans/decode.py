"""Decoding enriched JSON messages of the report topics into typed columns.

A message value is malformed when it is null, not valid UTF-8, not one JSON
object, or when a named field holds another JSON type than declared (a
number sent as text is malformed; an integer field must hold a JSON integer
that fits in 64 bits). Missing fields and JSON nulls become nulls, other
fields are ignored. A malformed row keeps all fields null and carries the
value's text in ``_corrupt_record``, so no report counts a row of nulls by
accident and the quarantine can say why a message was set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse import schemas
from gamepulse.functions import jsonvalue as J
from gamepulse.functions.time import event_date, event_timestamp

NULL_VALUE = "null_value"
NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"


def _leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        out.append((path, f.dataType))
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaf_paths(f.dataType, path))
    return out


def _name(path: tuple[str, ...], tag: str) -> str:
    return f"_{tag}_" + "__".join(path)


def _kind_of(type_name: Column) -> Column:
    """JSON type from a ``schema_of_variant`` string; null when absent."""
    return (
        F.when(type_name.isNull(), F.lit(None).cast("string"))
        .when(type_name == "VOID", F.lit("null"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name.startswith("OBJECT"), F.lit("object"))
        .when(type_name == "BIGINT", F.lit("long"))
        .when(
            type_name.isin("INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL"),
            F.lit("number"),
        )
        .otherwise(F.lit("other"))
    )


def _type_ok(kind: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        good = kind == "object"
    elif isinstance(dtype, T.StringType):
        good = kind == "string"
    elif isinstance(dtype, T.LongType):
        good = kind == "long"
    elif isinstance(dtype, T.DoubleType):
        good = kind.isin("long", "number")
    else:
        raise TypeError(f"unsupported field type {dtype}")
    return kind.isNull() | (kind == "null") | good


def _typed(path: tuple[str, ...], dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        inner = [_typed(path + (f.name,), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(F.col(_name(path, "k")) == "object", F.struct(*inner))
    return F.try_variant_get(F.col(_name(path, "v")), "$", dtype.simpleString())


def decode_text(rows: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """Add ``_reason``, ``_corrupt_record`` and the typed fields of JSON ``text``.

    Staged projections: the text is parsed once, each field's variant and
    JSON type are taken once, then checked and cast. ``_reason`` is null for
    a well-formed value, else ``null_value``, ``not_json`` or ``wrong_type``.
    A field nested in an object that is present must have its declared type
    too.
    """
    leaves = _leaf_paths(schema)
    keep = [c for c in rows.columns]
    staged = rows.withColumn("_doc", J.parse(F.col(text)))
    staged = staged.select(
        *keep,
        "_doc",
        F.schema_of_variant(F.col("_doc")).alias("_doc_type"),
        *[J.field(F.col("_doc"), path).alias(_name(path, "v")) for path, _ in leaves],
    )
    staged = staged.select(
        "*", *[_kind_of(F.schema_of_variant(F.col(_name(path, "v")))).alias(_name(path, "k")) for path, _ in leaves]
    )
    types_ok = F.lit(True)
    for path, dtype in leaves:
        ok = _type_ok(F.col(_name(path, "k")), dtype)
        if len(path) > 1:
            ok = ok | (F.col(_name(path[:-1], "k")) != "object") | F.col(_name(path[:-1], "k")).isNull()
        types_ok = types_ok & ok
    t = F.col(text)
    reason = (
        F.when(t.isNull(), F.lit(NULL_VALUE))
        .when(
            ~F.is_valid_utf8(t) | F.col("_doc").isNull() | ~F.col("_doc_type").startswith("OBJECT"),
            F.lit(NOT_JSON),
        )
        .when(~types_ok, F.lit(WRONG_TYPE))
        .otherwise(F.lit(None).cast("string"))
    )
    staged = staged.withColumn("_reason", reason)
    fields = [
        F.when(F.col("_reason").isNull(), _typed((f.name,), f.dataType)).alias(f.name) for f in schema.fields
    ]
    row = F.struct(
        *[F.col(c) for c in keep],
        F.col("_reason"),
        F.when(F.col("_reason").isNotNull(), t).alias("_corrupt_record"),
        *fields,
    )
    # A one-row generator fences the decoded columns: a later filter on them
    # (well-formed rows, non-null times) stays above it instead of being
    # pushed down and inlining the whole decoding into the filter.
    return staged.select(F.inline(F.array(row)))


def decode_messages(messages: DataFrame, topic: str, *, keep_reason: bool = False) -> DataFrame:
    """Decode one topic's messages; one row per message, nothing dropped.

    Columns: ``partition, offset, _id`` (key bytes as UTF-8), the topic's
    payload fields, ``timestamp`` and ``date`` of the event time, and
    ``_corrupt_record``. Works on batch and streaming DataFrames.
    """
    schema = schemas.TOPIC_PAYLOADS[topic]
    rows = messages.where(F.col("topic") == F.lit(topic)).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("_id"),
        F.col("value").cast("string").alias("_text"),
    )
    decoded = decode_text(rows, "_text", schema)
    return decoded.select(
        "partition",
        "offset",
        "_id",
        *[f.name for f in schema.fields],
        event_timestamp("time").alias("timestamp"),
        event_date("time").alias("date"),
        "_corrupt_record",
        *(["_reason"] if keep_reason else []),
    )


def quarantine(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Every malformed message of the report topics with its reason and text."""
    parts = []
    for topic in topics or list(schemas.TOPIC_PAYLOADS):
        rows = messages.where(F.col("topic") == F.lit(topic)).select(
            "topic", "partition", "offset", F.col("value").cast("string").alias("raw")
        )
        decoded = decode_text(rows, "raw", schemas.TOPIC_PAYLOADS[topic])
        parts.append(
            decoded.where(F.col("_reason").isNotNull()).select(
                "topic", "partition", "offset", F.col("_reason").alias("reason"), "raw"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def well_formed(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_messages(..., keep_reason=True)`` that parsed."""
    return decoded.where(F.col("_reason").isNull()).drop("_reason")
