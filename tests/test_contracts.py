"""Contract checks on hand-written documents, conforming and not."""

import pytest

from gamepulse.plans.contracts import CONTRACTS, contract_violations
from pyspark.sql import functions as F

INIT = '{"event-type": "init", "time": 1000, "user-id": 12, "country": "c1", "platform": "p2"}'
PURCHASE = '{"event-type": "in-app-purchase", "time": 2000, "purchase_value": 0, "user-id": "a", "product-id": "prod1"}'
MATCH = (
    '{"event-type": "match", "time": 3000, "user-a": "a", "user-b": "b", "user-a-postmatch-info": '
    '{"coin-balance-after-match": 0, "level-after-match": 1, "device": "d1", "platform": "p2"}, '
    '"winner": "a", "game-tier": 5, "duration": 30}'
)
INFO_B = '"user-b-postmatch-info": {"coin-balance-after-match": 3, "level-after-match": 2, "device": "d", "platform": "p"}'

CASES = [
    ("init", INIT, []),
    ("in-app-purchase", PURCHASE, []),
    ("match", MATCH, []),
    ("match", MATCH[:-1] + ", " + INFO_B + "}", []),
    ("match", MATCH[:-1] + ', "user-b-postmatch-info": null}', ["user-b-postmatch-info"]),
    ("init", None, ["$"]),
    ("init", '{"event-type": "init"', ["$"]),
    ("init", "[1, 2]", ["$"]),
    ("init", INIT[:-1] + ', "time": 5}', ["$"]),
    ("init", INIT.replace('"time": 1000', '"time": 1000.0'), ["time"]),
    ("init", INIT.replace('"time": 1000', '"time": 1e3'), ["time"]),
    ("init", INIT.replace('"time": 1000', '"time": -1'), ["time"]),
    ("init", INIT.replace('"time": 1000', '"time": -0'), []),
    ("match", MATCH.replace('"game-tier": 5', '"game-tier": -0'), ["game-tier"]),
    ("match", MATCH.replace('"game-tier": 5', '"game-tier": 0'), ["game-tier"]),
    ("init", INIT.replace('"time": 1000', '"time": "1000"'), ["time"]),
    ("init", INIT.replace('"time": 1000', '"time": 123456789012345678901234567890'), []),
    ("init", INIT.replace('"time": 1000', '"time": null'), ["time"]),
    ("init", INIT.replace('"time": 1000, ', ""), ["time"]),
    ("init", INIT[:-1] + ', "extra": 1}', ["extra"]),
    ("init", INIT.replace('"user-id": 12', '"user-id": ""'), ["user-id"]),
    ("init", INIT.replace('"user-id": 12', '"user-id": "' + "u" * 50 + '"'), []),
    ("init", INIT.replace('"user-id": 12', '"user-id": "' + "u" * 51 + '"'), ["user-id"]),
    ("init", INIT.replace('"user-id": 12', '"user-id": -3'), ["user-id"]),
    ("init", INIT.replace('"user-id": 12', '"user-id": 3.5'), ["user-id"]),
    ("init", INIT.replace('"country": "c1"', '"country": "' + "é" * 100 + '"'), []),
    ("init", INIT.replace('"country": "c1"', '"country": "' + "é" * 101 + '"'), ["country"]),
    ("init", INIT.replace('"event-type": "init"', '"event-type": "Init"'), ["event-type"]),
    ("init", INIT.replace('"country"', '"Country"'), ["Country", "country"]),
    ("in-app-purchase", PURCHASE.replace('"purchase_value": 0', '"purchase_value": 2.5'), []),
    ("in-app-purchase", PURCHASE.replace('"purchase_value": 0', '"purchase_value": -0.5'), ["purchase_value"]),
    ("in-app-purchase", PURCHASE.replace('"in-app-purchase"', '"in_app_purchase"'), ["event-type"]),
    ("match", MATCH.replace('"game-tier": 5', '"game-tier": 0'), ["game-tier"]),
    ("match", MATCH.replace('"device": "d1"', '"device": ""'), ["user-a-postmatch-info.device"]),
    ("match", MATCH.replace('"platform": "p2"', '"platform": "p2345678901"'), ["user-a-postmatch-info.platform"]),
    ("match", MATCH.replace('"level-after-match": 1', '"level-after-match": 1, "x": 1'), ["user-a-postmatch-info.x"]),
    ("match", MATCH.replace('"coin-balance-after-match": 0', '"coin-balance-after-match": -2'), ["user-a-postmatch-info.coin-balance-after-match"]),
    ("match", MATCH.replace('{"coin-balance-after-match": 0, "level-after-match": 1, "device": "d1", "platform": "p2"}', '"x"'), ["user-a-postmatch-info"]),
    ("match", MATCH.replace('"coin-balance-after-match": 0', '"coin-balance-after-match": 0, "coin-balance-after-match": 0'), ["$"]),
    ("match", MATCH.replace(', "user-b": "b"', ""), ["user-b"]),
    ("match", MATCH.replace('"winner": "a"', '"winner": 1'), ["winner"]),
]


@pytest.mark.parametrize("channel,body,expected", CASES)
def test_contract_case(spark, channel, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(contract_violations(F.col("body"), CONTRACTS[channel]).alias("v")).first().v
    assert got == expected


def test_pretty_printed_and_unicode_documents_conform(spark):
    body = '{\n  "event-type": "init",\n  "time": 7,\n  "user-id": "\\u00e9t\\u00e9",\n  "country": "São",\n  "platform": "x"\n}'
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(contract_violations(F.col("body"), CONTRACTS["init"]).alias("v")).first().v == []
