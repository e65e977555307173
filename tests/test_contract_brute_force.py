"""Contract checks against a brute-force checker written with ``json``.

The brute force parses each body keeping number tokens as written, then
walks the declared contract: missing, null, wrong type, out of range, wrong
length and fields not allowed are reported by dotted path; a body that is
null, not JSON, not one object or that repeats a name is ``$`` as a whole.
"""

import json
from decimal import Decimal

import pytest

from stored_tables import data_dir
from gamepulse import batch_jobs as B
from gamepulse.plans import contracts as C
from gamepulse.session import job_folder


class Whole(Exception):
    pass


class IntToken(str):
    """A JSON number written without fraction or exponent."""


class FloatToken(str):
    """Any other JSON number."""


def _no_repeats(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise Whole("repeated name")
    return dict(pairs)


def _reject(token):
    raise Whole(token)


def _int_ok(v, minimum):
    return isinstance(v, IntToken) and (minimum is None or int(v) >= minimum)


def _len_ok(v, rule):
    return isinstance(v, str) and not isinstance(v, (IntToken, FloatToken)) and rule.min_len <= len(v) <= rule.max_len


def _ok(v, rule):
    if rule.kind == "const":
        return _len_ok(v, C.Rule("str", min_len=0, max_len=10**9)) and v == rule.const
    if rule.kind == "str":
        return _len_ok(v, rule)
    if rule.kind == "int":
        return _int_ok(v, rule.minimum)
    if rule.kind == "number":
        return isinstance(v, (IntToken, FloatToken)) and Decimal(v) >= Decimal(str(rule.minimum))
    if rule.kind == "id":
        return _len_ok(v, rule) or _int_ok(v, rule.minimum)
    if rule.kind == "object":
        return isinstance(v, dict)
    raise ValueError(rule.kind)


def _check(obj, contract, prefix, out):
    for name in obj:
        if name not in contract:
            out.add(".".join(prefix + (name,)))
    for name, rule in contract.items():
        path = ".".join(prefix + (name,))
        if name not in obj:
            if rule.required:
                out.add(path)
            continue
        v = obj[name]
        if v is None or not _ok(v, rule):
            out.add(path)
        if rule.kind == "object" and isinstance(v, dict):
            _check(v, rule.fields, prefix + (name,), out)


def brute_force_violations(body, contract):
    if body is None:
        return ["$"]
    try:
        doc = json.loads(
            body,
            object_pairs_hook=_no_repeats,
            parse_constant=_reject,
            parse_int=IntToken,
            parse_float=FloatToken,
        )
    except (ValueError, Whole):
        return ["$"]
    if not isinstance(doc, dict):
        return ["$"]
    out = set()
    _check(doc, contract, (), out)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("channel", sorted(C.CONTRACTS))
def test_contract_matches_brute_force(spark, folder, channel):
    root = data_dir(folder)
    inbox = spark.read.parquet(f"{root}/contract_inbox.parquet").where(f"channel = '{channel}'")
    want = {r.msg_id: brute_force_violations(r.body, C.CONTRACTS[channel]) for r in inbox.collect()}
    got = {r.msg_id: list(r.violations) for r in B._contract(spark, root, channel).collect()}
    assert got.keys() == want.keys()
    diffs = [(m, got[m], want[m]) for m in want if got[m] != want[m]]
    assert not diffs, f"{len(diffs)} documents differ, first: {diffs[:3]}"


def test_check_job_routes_every_document_once(spark):
    root = data_dir("odd")
    out = job_folder(spark, "contract-check-test")
    checked = {r.msg_id: r for r in B.contract_check_job(spark, root, out=out).collect()}
    inbox = spark.read.parquet(f"{root}/contract_inbox.parquet").select("msg_id").collect()
    assert set(checked) == {r.msg_id for r in inbox}
    passed = []
    for channel in C.CONTRACTS:
        passed += [r.msg_id for r in spark.read.parquet(f"{out}/events/{channel}").select("msg_id").collect()]
    quarantined = {r.msg_id: list(r.violations) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert len(passed) == len(set(passed)) and not set(passed) & set(quarantined)
    assert set(passed) == {m for m, r in checked.items() if r.conforms}
    assert quarantined == {m: list(r.violations) for m, r in checked.items() if not r.conforms}
