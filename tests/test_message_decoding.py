"""Message decoding and the daily users job against a brute-force decoder.

The brute force decodes every message with Python's ``json`` module under
the same rules: a value that is null, not UTF-8, not one JSON object, that
repeats a name, or whose named fields hold another JSON type is set aside;
integers must be written as integers and fit in 64 bits.
"""

import datetime as dt
import json

import pytest

from compare import assert_same_rows
from stored_tables import data_dir
from gamepulse import batch_jobs as B

TEXT_FIELDS = ["eventType", "userId", "country", "platform"]
DAY_MS = 86_400_000


class Malformed(Exception):
    pass


def _no_repeats(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise Malformed("repeated name")
    return dict(pairs)


def _reject_constant(token):
    raise Malformed(token)


def _decode(value):
    if value is None:
        raise Malformed("null")
    try:
        doc = json.loads(
            bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats, parse_constant=_reject_constant
        )
    except (UnicodeDecodeError, ValueError) as err:
        raise Malformed(str(err)) from err
    if not isinstance(doc, dict):
        raise Malformed("not an object")
    for name in TEXT_FIELDS:
        v = doc.get(name)
        if v is not None and not isinstance(v, str):
            raise Malformed(name)
    t = doc.get("time")
    if t is not None and (isinstance(t, bool) or not isinstance(t, int) or not -(2**63) <= t < 2**63):
        raise Malformed("time")
    return doc


def _brute_force(messages):
    users = {}
    for m in messages:
        try:
            doc = _decode(m.value)
        except Malformed:
            continue
        t = doc.get("time")
        day = None if t is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t - t % DAY_MS)
        group = users.setdefault((day, doc.get("country"), doc.get("platform")), set())
        if doc.get("userId") is not None:
            group.add(doc["userId"])
    return [(day, c, p, len(ids)) for (day, c, p), ids in users.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_users_job_matches_brute_force(spark, folder):
    root = data_dir(folder)
    messages = (
        spark.read.parquet(f"{root}/wire_messages.parquet").where("topic = 'init_enriched'").select("value").collect()
    )
    got = B.daily_users_job(spark, root).collect()
    assert_same_rows(got, _brute_force(messages), f"daily_users_job@{folder}")


MATCH_TEXT = ["eventType", "userA", "userB", "winner", "countryA", "countryB"]
MATCH_INTS = ["time", "gameTier", "duration"]
INFO_TEXT = ["device", "platform"]
INFO_INTS = ["coinBalanceAfterMatch", "levelAfterMatch"]


def _is_long(v):
    return not isinstance(v, bool) and isinstance(v, int) and -(2**63) <= v < 2**63


def _check_fields(doc, text, ints):
    for name in text:
        if doc.get(name) is not None and not isinstance(doc[name], str):
            raise Malformed(name)
    for name in ints:
        if doc.get(name) is not None and not _is_long(doc[name]):
            raise Malformed(name)


def _decode_match(value):
    if value is None:
        raise Malformed("null")
    try:
        doc = json.loads(
            bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats, parse_constant=_reject_constant
        )
    except (UnicodeDecodeError, ValueError) as err:
        raise Malformed(str(err)) from err
    if not isinstance(doc, dict):
        raise Malformed("not an object")
    _check_fields(doc, MATCH_TEXT, MATCH_INTS)
    infos = {}
    for name in ("userAPostmatchInfo", "userBPostmatchInfo"):
        info = doc.get(name)
        if info is None:
            infos[name] = None
            continue
        if not isinstance(info, dict):
            raise Malformed(name)
        _check_fields(info, INFO_TEXT, INFO_INTS)
        infos[name] = tuple(info.get(f) for f in INFO_INTS + INFO_TEXT)
    return doc, infos


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_match_matches_brute_force(spark, folder):
    root = data_dir(folder)
    messages = (
        spark.read.parquet(f"{root}/wire_messages.parquet")
        .where("topic = 'match_enriched'")
        .select("partition", "offset", "value")
        .collect()
    )
    want = {}
    for m in messages:
        try:
            doc, infos = _decode_match(m.value)
        except Malformed:
            want[(m.partition, m.offset)] = None
            continue
        want[(m.partition, m.offset)] = (
            tuple(doc.get(f) for f in MATCH_TEXT + MATCH_INTS),
            infos["userAPostmatchInfo"],
            infos["userBPostmatchInfo"],
        )
    got = {}
    for r in B.decode_match(spark, root).collect():
        if r._corrupt_record is not None:
            got[(r.partition, r.offset)] = None
            continue
        a, b = r.userAPostmatchInfo, r.userBPostmatchInfo
        got[(r.partition, r.offset)] = (
            tuple(r[f] for f in MATCH_TEXT + MATCH_INTS),
            None if a is None else tuple(a[f] for f in INFO_INTS + INFO_TEXT),
            None if b is None else tuple(b[f] for f in INFO_INTS + INFO_TEXT),
        )
    # A null value is malformed but has no text to keep as corrupt record.
    for m in messages:
        if m.value is None:
            got[(m.partition, m.offset)] = None
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, f"{len(diffs)} messages differ, first: {diffs[:3]}"


def _number(v):
    return not isinstance(v, bool) and isinstance(v, (int, float))


# Per topic: text fields, integer fields, number fields, nested objects.
TOPIC_FIELDS = {
    "init_enriched": (TEXT_FIELDS, ["time"], [], []),
    "in_app_purchase_enriched": (["eventType", "userId", "productId", "country"], ["time"], ["purchaseValue"], []),
    "match_enriched": (MATCH_TEXT, MATCH_INTS, [], ["userAPostmatchInfo", "userBPostmatchInfo"]),
}


def _reason(topic, value):
    """The quarantine reason of a message, None when it is well formed."""
    if value is None:
        return "null_value"
    try:
        doc = json.loads(
            bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats, parse_constant=_reject_constant
        )
    except (UnicodeDecodeError, ValueError, Malformed):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    text, ints, numbers, objects = TOPIC_FIELDS[topic]
    try:
        _check_fields(doc, text, ints)
        for name in numbers:
            if doc.get(name) is not None and not _number(doc[name]):
                raise Malformed(name)
        for name in objects:
            info = doc.get(name)
            if info is not None:
                if not isinstance(info, dict):
                    raise Malformed(name)
                _check_fields(info, INFO_TEXT, INFO_INTS)
    except Malformed:
        return "wrong_type"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, folder):
    root = data_dir(folder)
    messages = spark.read.parquet(f"{root}/wire_messages.parquet").select("topic", "partition", "offset", "value")
    want = {}
    for m in messages.collect():
        if m.topic in TOPIC_FIELDS:
            reason = _reason(m.topic, m.value)
            if reason is not None:
                want[(m.topic, m.partition, m.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in B.wire_quarantine(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selected_country_report_matches_brute_force(spark, folder):
    root = data_dir(folder)
    topic = "in_app_purchase_enriched"
    messages = spark.read.parquet(f"{root}/wire_messages.parquet").where(f"topic = '{topic}'").select("value")
    revenue = {}
    for m in messages.collect():
        if _reason(topic, m.value) is not None:
            continue
        doc = json.loads(bytes(m.value).decode("utf-8"))
        t = doc.get("time")
        if t is None:
            continue
        minute = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t - t % 60_000)
        group = (minute, doc.get("country"))
        value = doc.get("purchaseValue")
        revenue[group] = revenue.get(group, None) if value is None else (revenue.get(group) or 0.0) + float(value)
    got = B.report_selection(spark, root, per_country=True)
    assert {r.report for r in got.select("report").distinct().collect()} == {"minute_revenue_by_country"}
    assert_same_rows(
        got.select("timestamp", "country", "countryRevenue").collect(),
        [(m, c, v) for (m, c), v in revenue.items()],
        f"report_selection@{folder}",
    )


# Decoded columns per topic, in the order the brute force builds them.
DECODED_FIELDS = {
    "init_enriched": ("decode_init", ["eventType", "userId", "country", "platform", "time"]),
    "in_app_purchase_enriched": (
        "decode_purchase",
        ["eventType", "userId", "productId", "country", "time", "purchaseValue"],
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("topic", sorted(DECODED_FIELDS))
def test_flat_decoders_match_brute_force(spark, folder, topic):
    root = data_dir(folder)
    job, fields = DECODED_FIELDS[topic]
    messages = (
        spark.read.parquet(f"{root}/wire_messages.parquet")
        .where(f"topic = '{topic}'")
        .select("partition", "offset", "value")
        .collect()
    )
    want = {}
    for m in messages:
        if _reason(topic, m.value) is not None:
            want[(m.partition, m.offset)] = None
            continue
        doc = json.loads(bytes(m.value).decode("utf-8"))
        row = [doc.get(f) for f in fields]
        if "purchaseValue" in fields and row[-1] is not None:
            row[-1] = float(row[-1])
        want[(m.partition, m.offset)] = tuple(row)
    # A null value is malformed but has no text to keep as corrupt record.
    null_values = {(m.partition, m.offset) for m in messages if m.value is None}
    got = {}
    for r in getattr(B, job)(spark, root).collect():
        malformed = r._corrupt_record is not None or (r.partition, r.offset) in null_values
        got[(r.partition, r.offset)] = None if malformed else tuple(r[f] for f in fields)
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, f"{len(diffs)} messages differ, first: {diffs[:3]}"
