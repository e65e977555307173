"""Readers for the stored event, lookup and message tables.

Tables are parquet, one folder or file per table under a root path. Readers
apply the declared schema; column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gamepulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    return dt


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` and fail unless its stored columns have the declared types.

    Unlike ``spark.read.schema(...)``, which may widen or coerce, this compares
    the stored schema with the declaration first and raises on any difference
    in a declared column's type, nested fields included.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: _strip_nullability(f.dataType) for f in stored.schema.fields}
    for field in schema.fields:
        if field.name not in stored_types:
            raise ValueError(f"column {field.name} is missing from {path}")
        want = _strip_nullability(field.dataType)
        if stored_types[field.name] != want:
            raise ValueError(
                f"column {field.name} is stored as {stored_types[field.name].simpleString()}, "
                f"declared {want.simpleString()}"
            )
    return stored.select(*[f.name for f in schema.fields])


def match_stream_columns() -> T.StructType:
    """The keyed match event stream: envelope key and seq plus the payload."""
    return T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("seq", T.LongType())]
        + [f for f in schemas.MATCH_PAYLOAD if f.name != "eventType"]
    )


def read_match_events_typed(spark: SparkSession, root: str) -> DataFrame:
    """Match events as a keyed stream of typed records, nothing filtered."""
    return read_typed(spark, table_path(root, "match_events"), match_stream_columns())
