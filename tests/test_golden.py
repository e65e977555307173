"""A hand-sized scenario covering the validation and enrichment rules.

Players a, b and c; platforms p1 = ps5, p2 = gameCube; countries c1 =
Brazil, c2 = Japan. Times are milliseconds after midnight UTC, so minute 0
is [0, 60000) and minute 1 is [60000, 120000).
"""

import datetime as dt

import pytest

from gamepulse import schemas
from gamepulse.plans import enrichment as E
from gamepulse.plans import quality as Q

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
INFO = {"coinBalanceAfterMatch": 1, "levelAfterMatch": 1, "device": "d", "platform": "p1"}

# (seq, type, key, time, payload)
SCENARIO = [
    (1, "purchase", "a", 5000, ("a", 1.0)),
    (2, "init", "a", 1000, ("c1", "p2")),
    (3, "init", "b", 2000, ("c2", "p1")),
    (4, "init", "c", 3000, ("zz", "p1")),
    (5, "purchase", "a", 1000, ("a", 2.0)),
    (6, "purchase", "a", 10000, ("a", 4.0)),
    (7, "purchase", "b", 59999, ("b", 8.0)),
    (8, "purchase", "a", 20000, ("zz", 16.0)),
    (9, "purchase", "c", 20000, ("c", 32.0)),
    (10, "match", "a", 30000, ("a", "b")),
    (11, "match", "a", 31000, ("a", "c")),
    (12, "match", "b", 32000, ("b", "b")),
    (13, "init", "a", 70000, ("c2", "p2")),
    (14, "purchase", "a", 65000, ("a", 64.0)),
    (15, "purchase", "a", 80000, ("a", 128.0)),
    (16, "init", "a", 500, ("c1", "p2")),
    (17, "purchase", "a", 60000, ("a", 256.0)),
    (18, "init", "b", 90000, ("c1", "zz")),
    (19, "purchase", "b", 85000, ("b", 512.0)),
    (20, "match", "a", 61000, ("zz", "b")),
    (21, "match", "a", 62000, ("zz", "c")),
    (22, "match", "c", 63000, ("c", "a")),
]

EXPECTED_OUTCOMES = {
    1: "no_init", 2: "valid", 3: "valid", 4: "bad_country", 5: "not_after_init",
    6: "enriched", 7: "enriched", 8: "unmatched", 9: "no_init", 10: "enriched",
    11: "enriched", 12: "enriched", 13: "valid", 14: "not_after_init", 15: "enriched",
    16: "valid", 17: "enriched", 18: "bad_platform", 19: "enriched", 20: "enriched",
    21: "unmatched", 22: "no_init",
}


@pytest.fixture(scope="module")
def pipeline(spark):
    inits = [
        (k, s, T0, "init", t, k, p[0], p[1]) for s, ty, k, t, p in SCENARIO if ty == "init"
    ]
    purchases = [
        (k, s, T0, "in_app_purchase", t, p[1], p[0], "prod") for s, ty, k, t, p in SCENARIO if ty == "purchase"
    ]
    matches = [
        (k, s, T0, "match", t, p[0], p[1], INFO, None, p[0], 5, 60) for s, ty, k, t, p in SCENARIO if ty == "match"
    ]
    feed = [("p1", "ps5", 100, T0), ("p2", "gameCube", 101, T0)]
    countries = [("c1", "Brazil", 102, T0), ("c2", "Japan", 103, T0)]
    return E.run_pipeline(
        spark.createDataFrame(inits, schemas.INIT_EVENTS),
        spark.createDataFrame(purchases, schemas.PURCHASE_EVENTS),
        spark.createDataFrame(matches, schemas.MATCH_EVENTS),
        spark.createDataFrame(feed, schemas.LOOKUP_FEED),
        spark.createDataFrame(countries, schemas.LOOKUP_FEED),
        hot_key_rows=3,
    )


def test_outcomes(pipeline):
    got = {r.seq: r.outcome for r in pipeline.outcomes().collect()}
    assert got == EXPECTED_OUTCOMES


def test_countries(pipeline):
    rows = {r.seq: r for r in pipeline.events.collect()}
    assert [rows[s].country for s in (6, 7, 15, 17, 19)] == ["Brazil", "Japan", "Japan", "Brazil", "Japan"]
    assert (rows[10].countryA, rows[10].countryB) == ("Brazil", "Japan")
    assert (rows[11].countryA, rows[11].countryB) == ("Brazil", "")
    assert (rows[12].countryA, rows[12].countryB) == ("Japan", "Japan")
    assert (rows[20].countryA, rows[20].countryB) == ("", "Japan")
    assert rows[8].reject_reason is None and rows[8].matched is False


def test_platform_capitalized_for_valid_inits_only(pipeline):
    inits = {r.seq: r for r in pipeline.inits.collect()}
    assert inits[2].platform == "GameCube" and inits[3].platform == "Ps5"
    assert inits[18].platform == "Unknown" and inits[4].country == "Unknown"


def _minute(m):
    return dt.datetime(1970, 1, 1) + dt.timedelta(minutes=m)


def test_latest_profile_is_last_to_arrive(pipeline):
    latest = {r.key: (r.seq, r.country) for r in Q.latest_profiles(pipeline.valid_inits).collect()}
    assert latest == {"a": (16, "Brazil"), "b": (3, "Japan")}


def test_profile_history(pipeline):
    hist = {r.seq: r.replaced_by_seq for r in Q.profile_history(pipeline.valid_inits, hot_key_rows=2).collect()}
    assert hist == {2: 13, 13: 16, 16: None, 3: None}
