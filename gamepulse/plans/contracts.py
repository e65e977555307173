"""Checking JSON documents against the declared event contracts.

Each contract lists the fields a document must have, all present and not
null, and nothing else at any level. A document that is null, not JSON, not
one object, or that repeats a field name at any level breaks the contract as
a whole (violation ``$``). Otherwise every offending field is reported by its
dotted path: missing, null, wrong JSON type, out of range, wrong length, or
not allowed. Integers are numbers written without fraction or exponent, of
any size; lengths count Unicode code points; names are case-sensitive.

All checks are built-in column expressions over the parsed VARIANT, so a
document is parsed once and checked inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import jsonvalue as J
from gamepulse.functions.time import utc_date


@dataclass(frozen=True)
class Rule:
    """What one field must hold."""

    kind: str  # "const", "int", "number", "str", "id", "object"
    minimum: int | float | None = None
    min_len: int | None = None
    max_len: int | None = None
    const: str | None = None
    required: bool = True
    fields: dict[str, Rule] = field(default_factory=dict)


def _str(lo: int, hi: int) -> Rule:
    return Rule("str", min_len=lo, max_len=hi)


# The three event contracts: field names, JSON types and bounds.
INIT_CONTRACT = {
    "event-type": Rule("const", const="init"),
    "time": Rule("int", minimum=0),
    "user-id": Rule("id", minimum=0, min_len=1, max_len=50),
    "country": _str(1, 100),
    "platform": _str(1, 100),
}

PURCHASE_CONTRACT = {
    "event-type": Rule("const", const="in-app-purchase"),
    "time": Rule("int", minimum=0),
    "purchase_value": Rule("number", minimum=0),
    "user-id": Rule("id", minimum=0, min_len=1, max_len=50),
    "product-id": _str(1, 100),
}

POSTMATCH_INFO_CONTRACT = {
    "coin-balance-after-match": Rule("int", minimum=0),
    "level-after-match": Rule("int", minimum=0),
    "device": _str(1, 200),
    "platform": _str(1, 10),
}

MATCH_CONTRACT = {
    "event-type": Rule("const", const="match"),
    "time": Rule("int", minimum=0),
    "user-a": _str(1, 50),
    "user-b": _str(1, 50),
    "user-a-postmatch-info": Rule("object", fields=POSTMATCH_INFO_CONTRACT),
    "user-b-postmatch-info": Rule("object", fields=POSTMATCH_INFO_CONTRACT, required=False),
    "winner": _str(1, 50),
    "game-tier": Rule("int", minimum=1),
    "duration": Rule("int", minimum=0),
}

# Channel name -> contract.
CONTRACTS = {
    "init": INIT_CONTRACT,
    "in-app-purchase": PURCHASE_CONTRACT,
    "match": MATCH_CONTRACT,
}

WHOLE_DOCUMENT = "$"


def _int_ok(token: Column, minimum: int | None) -> Column:
    ok = J.is_integer_token(token)
    if minimum is not None:
        if minimum == 0:
            # JSON allows no leading zeros, so "-0" is the one negative token
            # that is not below zero.
            ok = ok & (~token.startswith("-") | (token == "-0"))
        elif minimum == 1:
            ok = ok & ~token.startswith("-") & (token != "0")
        else:
            ok = ok & (token.cast("decimal(38,0)") >= F.lit(minimum))
    return ok


def _len_ok(value: Column, rule: Rule) -> Column:
    n = F.length(F.try_variant_get(value, "$", "string"))
    return (n >= F.lit(rule.min_len)) & (n <= F.lit(rule.max_len))


def _value_ok(text: Column, value: Column, k: Column, path: tuple[str, ...], rule: Rule) -> Column:
    """True when the present, non-null field ``value`` (JSON type ``k``) at ``path`` satisfies ``rule``."""
    if rule.kind == "const":
        return (k == "string") & (F.try_variant_get(value, "$", "string") == F.lit(rule.const))
    if rule.kind == "str":
        return (k == "string") & _len_ok(value, rule)
    if rule.kind == "int":
        return (k == "number") & _int_ok(J.token_text(text, path), rule.minimum)
    if rule.kind == "number":
        return (k == "number") & (F.try_variant_get(value, "$", "double") >= F.lit(float(rule.minimum)))
    if rule.kind == "id":
        as_str = (k == "string") & _len_ok(value, rule)
        as_int = (k == "number") & _int_ok(J.token_text(text, path), rule.minimum)
        return as_str | as_int
    if rule.kind == "object":
        return k == "object"
    raise ValueError(f"unknown rule kind {rule.kind}")


def _violations(text: Column, doc: Column, contract: dict[str, Rule], prefix: tuple[str, ...] = ()) -> list[Column]:
    """Columns that are a dotted path when that field breaks the contract."""
    out: list[Column] = []
    dotted = ".".join(prefix)
    allowed = F.array(*[F.lit(n) for n in contract])
    keys = J.object_keys(text, prefix)
    extras = F.filter(keys, lambda k: ~F.array_contains(allowed, k))
    if prefix:
        extras = F.transform(extras, lambda k: F.concat(F.lit(dotted + "."), k))
    out.append(extras)
    for name, rule in contract.items():
        path = prefix + (name,)
        value = J.field(doc, path)
        k = J.kind(value)
        present = value.isNotNull()
        is_null = k == "null"
        if rule.required:
            bad = ~present | is_null | ~_value_ok(text, value, k, path, rule)
        else:
            bad = present & (is_null | ~_value_ok(text, value, k, path, rule))
        out.append(F.array(F.when(bad, F.lit(".".join(path)))))
        if rule.kind == "object":
            is_obj = k == "object"
            for inner in _violations(text, doc, rule.fields, path):
                out.append(F.when(is_obj, inner).otherwise(F.array().cast("array<string>")))
    return out


def contract_violations(body: Column, contract: dict[str, Rule], doc: Column | None = None) -> Column:
    """Sorted distinct dotted paths of fields that break ``contract``.

    ``["$"]`` when the body is null, not JSON, not one object or repeats a
    field name; empty when the document conforms. ``doc`` is the parsed body
    when the caller has parsed it once already.
    """
    doc = J.parse(body) if doc is None else doc
    whole = doc.isNull() | (J.kind(doc) != "object")
    parts = _violations(body, doc, contract)
    merged = F.array_compact(F.flatten(F.array(*parts)))
    return F.when(whole, F.array(F.lit(WHOLE_DOCUMENT))).otherwise(
        F.array_sort(F.array_distinct(merged))
    )


def check_contract(inbox: DataFrame, channel: str) -> DataFrame:
    """``(msg_id, conforms, violations)`` for the inbox rows of ``channel``."""
    rows = inbox.where(F.col("channel") == F.lit(channel)).withColumn("_doc", J.parse(F.col("body")))
    v = contract_violations(F.col("body"), CONTRACTS[channel], F.col("_doc"))
    return rows.select("msg_id", v.alias("violations")).select(
        "msg_id", (F.size("violations") == 0).alias("conforms"), "violations"
    )


def check_all(inbox: DataFrame) -> DataFrame:
    """``(msg_id, channel, received_at, body, violations, conforms)`` for every inbox row.

    The contract is chosen by channel; a channel without a contract breaks
    as a whole document. Each channel is checked in its own branch of a
    union, filtered on the channel, so a row evaluates its own contract's
    checks only and each branch's plan stays small.
    """
    parts = []
    for channel, contract in CONTRACTS.items():
        rows = inbox.where(F.col("channel") == F.lit(channel)).withColumn("_doc", J.parse(F.col("body")))
        parts.append(
            rows.select(
                "msg_id",
                "channel",
                "received_at",
                "body",
                contract_violations(F.col("body"), contract, F.col("_doc")).alias("violations"),
            )
        )
    unknown = ~F.coalesce(F.col("channel").isin(*CONTRACTS), F.lit(False))
    parts.append(
        inbox.where(unknown).select(
            "msg_id", "channel", "received_at", "body", F.array(F.lit(WHOLE_DOCUMENT)).alias("violations")
        )
    )
    checked = parts[0]
    for part in parts[1:]:
        checked = checked.unionByName(part)
    return checked.withColumn("conforms", F.size("violations") == 0)


# Contract field names -> event record field names, for conforming documents.
RECORD_NAMES = {
    "event-type": "eventType",
    "time": "time",
    "user-id": "userId",
    "country": "country",
    "platform": "platform",
    "purchase_value": "purchaseValue",
    "product-id": "productId",
    "user-a": "userA",
    "user-b": "userB",
    "winner": "winner",
    "game-tier": "gameTier",
    "duration": "duration",
    "coin-balance-after-match": "coinBalanceAfterMatch",
    "level-after-match": "levelAfterMatch",
    "device": "device",
    "user-a-postmatch-info": "userAPostmatchInfo",
    "user-b-postmatch-info": "userBPostmatchInfo",
}


def _typed(doc: Column, path: tuple[str, ...], rule: Rule) -> Column:
    value = J.field(doc, path)
    if rule.kind == "object":
        inner = [_typed(doc, path + (n,), r).alias(RECORD_NAMES[n]) for n, r in rule.fields.items()]
        return F.when(J.kind(value) == "object", F.struct(*inner))
    if rule.kind == "int":
        return F.try_variant_get(value, "$", "bigint")
    if rule.kind == "number":
        return F.try_variant_get(value, "$", "double")
    return F.try_variant_get(value, "$", "string")


def typed_events(checked: DataFrame, channel: str) -> DataFrame:
    """Conforming documents of ``channel`` as typed event records."""
    contract = CONTRACTS[channel]
    doc = J.parse(F.col("body"))
    rows = checked.where((F.col("channel") == F.lit(channel)) & F.col("conforms"))
    return rows.select(
        "msg_id",
        "received_at",
        *[_typed(doc, (n,), r).alias(RECORD_NAMES[n]) for n, r in contract.items()],
    )


def violation_summary(checked: DataFrame) -> DataFrame:
    """Documents per channel, UTC day and offending path, with their share.

    The share divides by all documents of that channel and day, conforming
    ones included.
    """
    # One pass: every document adds a null marker path next to its
    # violations, so one aggregate counts both the documents per path and
    # all documents per channel and day; both sides of the final join read
    # the same aggregate.
    day = utc_date("received_at")
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("violations"))
    counts = (
        checked.select("channel", day.alias("day"), F.explode(marked).alias("path"))
        .groupBy("channel", "day", "path")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    totals = counts.where(F.col("path").isNull()).select("channel", "day", F.col("documents").alias("_all"))
    per_path = counts.where(F.col("path").isNotNull())
    return per_path.join(totals, ["channel", "day"]).select(
        "channel", "day", "path", "documents", (F.col("documents") / F.col("_all")).alias("share")
    )
