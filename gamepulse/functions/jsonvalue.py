"""JSON value inspection on Spark's VARIANT type, JVM-side.

Text is parsed once with ``try_parse_json``, which yields null for text that
is not JSON and for objects that repeat a field name at any level. The JSON
type of a field comes from ``schema_of_variant`` of that field. The variant
form normalizes ``1.0`` to an integral decimal, so whether a number was
written as an integer (no fraction, no exponent) is read from its token text
as ``get_json_object`` returns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def json_path(keys: Sequence[str]) -> str:
    """A JSON path with bracket steps, safe for names holding ``-`` or ``.``."""
    return "$" + "".join(f"['{k}']" for k in keys)


def parse(text: Column) -> Column:
    """The variant of ``text``; null if it is not one JSON value or repeats a name.

    The parser stops after the first value. So the text is parsed as the first of
    two array elements, the second a hash of it: that is found in its place only if
    nothing but one value stands before it.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def field(doc: Column, keys: Sequence[str]) -> Column:
    """The variant at ``keys``; SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(doc, json_path(keys), "variant")


# Leading word of a variant's schema -> JSON type. Objects, arrays and
# decimals carry parameters after the word (``OBJECT<...>``, ``DECIMAL(3,1)``).
KINDS = {
    "VOID": "null",
    "STRING": "string",
    "OBJECT": "object",
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "INT": "number",
    "SMALLINT": "number",
    "TINYINT": "number",
    "DOUBLE": "number",
    "FLOAT": "number",
    "DECIMAL": "number",
}


def kind(value: Column) -> Column:
    """JSON type of a variant: string, number, object, array, boolean or null.

    SQL null when the field is absent; ``other`` for any other variant type.
    """
    head = F.regexp_extract(F.schema_of_variant(value), r"^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(names[head], F.lit("other")))


def token_text(text: Column, keys: Sequence[str]) -> Column:
    """The raw token of a scalar field as ``get_json_object`` renders it."""
    return F.get_json_object(text, json_path(keys))


def is_integer_token(token: Column) -> Column:
    """Written without fraction or exponent, any number of digits."""
    return token.rlike(INTEGER_TEXT)


def object_keys(text: Column, keys: Sequence[str] = ()) -> Column:
    """Names of the object at ``keys`` in ``text``, repeats included."""
    target = text if not keys else F.get_json_object(text, json_path(keys))
    return F.json_object_keys(target)
