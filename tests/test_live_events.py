"""The live validation stream and its second pass against a plain event loop."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from stored_tables import data_dir
from gamepulse import schemas
from gamepulse.plans import quality as Q
from gamepulse.sources.tables import read_table
from gamepulse.streaming import jobs as S
from gamepulse.streaming.lookups import keyed_state, name_inits
from gamepulse.streaming.reingestion import judge_again
from gamepulse.streaming.validation import published, start_events


def latest_before(versions, seq):
    found = [v for v in versions if seq is None or v[0] < seq]
    return max(found, key=lambda v: v[0]) if found else None


def judge(kind, row, profile):
    """The outcome of one event; ``profile`` gives ``(seq, time, country)`` of a player id."""
    own = profile(row.key)
    if own is None:
        return "no_init"
    if not row.time > own[1]:
        return "not_after_init"
    found = [profile(row.userId)] if kind == "purchase" else [profile(row.userA), profile(row.userB)]
    known = [p for p in found if p] if kind == "purchase" else [p for p in found if p and p[2] != ""]
    return "enriched" if known else "unmatched"


def replay(tables):
    """``(kind, seq, key, first outcome, second outcome)``; the second is null for accepted events."""
    names = {feed: {} for feed in ("platform", "country")}
    for feed, versions in names.items():
        for row in tables[f"{feed}_feed"]:
            versions.setdefault(row.key, []).append((row.seq, row.value))

    def judge_inits(inits, seq):
        profiles, outcomes = {}, {}
        for row in inits:
            at = row.seq if seq else None
            country, platform = ((latest_before(names[f].get(row[f], []), at) or (0, None))[1] for f in ("country", "platform"))
            bad = [n in (None, "Unknown", "Error") for n in (country, platform)]
            outcomes[row.seq] = "bad_country" if bad[0] else "bad_platform" if bad[1] else "valid"
            if outcomes[row.seq] == "valid" and row.key is not None:
                profiles.setdefault(row.key, []).append((row.seq, row.time, country))
        return profiles, outcomes

    profiles, first = judge_inits(tables["init_events"], True)
    again, second = judge_inits([r for r in tables["init_events"] if first[r.seq] != "valid"], False)
    result = [("init", r.seq, r.key, first[r.seq], second.get(r.seq)) for r in tables["init_events"]]
    for kind in ("purchase", "match"):
        for row in tables[f"{kind}_events"]:
            outcome, later = judge(kind, row, lambda i: latest_before(profiles.get(i, []), row.seq)), None
            if outcome != "enriched":
                later = judge(kind, row, lambda i: latest_before(again.get(i, []), row.seq) or latest_before(profiles.get(i, []), None))
            result.append((kind, row.seq, row.key, outcome, later))
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_outcomes_and_second_pass(spark, folder):
    root = data_dir(folder)
    tables = {name: read_table(spark, root, name).collect() for name in (*S.EVENT_TABLES, *S.LOOKUP_FEEDS)}
    want = replay(tables)
    assert_same_rows(S.live_events_job(spark, root).collect(), [row[:4] for row in want], "live")
    resent = [row for row in want if row[4] is not None]
    assert resent and any(row[4] in ("valid", "enriched") for row in resent)
    assert_same_rows(S.side_output_reingestion_job(spark, root).collect(), resent, "second pass")


def test_a_new_name_counts_for_later_inits_only(spark, tmp_path):
    # Made up for the test: the platform gets its name, then a new one, between two runs of the stream.
    feeds = [[("p", "Old", 1), ("c", "Land", 2)], [("p", "New", 10), ("c", None, 20)]]
    inits = [[("u1", 5), ("u0", 0)], [("u2", 8), ("u3", 15), ("u4", 25)]]
    for part in (0, 1):
        for name, key in (("platform_feed", "p"), ("country_feed", "c")):
            rows = [(k, v, seq, None) for k, v, seq in feeds[part] if k == key]
            spark.createDataFrame(rows, schemas.LOOKUP_FEED).write.parquet(f"{tmp_path}/{name}/{part}")
        rows = [(u, seq, None, "init", 0, u, "c", "p") for u, seq in inits[part]]
        spark.createDataFrame(rows, schemas.INIT_EVENTS).write.parquet(f"{tmp_path}/inits/{part}")
        read = lambda name, schema: S.read_stream_table(spark, f"{tmp_path}/{name}/*", schema)
        feeds_read = [read(name, schemas.LOOKUP_FEED) for name in ("platform_feed", "country_feed")]
        with keyed_state(spark):
            S.run_available(S._store_writer(name_inits(read("inits", schemas.INIT_EVENTS), *feeds_read), f"{tmp_path}/named"))
    named = spark.read.parquet(f"{tmp_path}/named").orderBy(F.col("seq")).select("key", "platform", "country").collect()
    assert [tuple(r) for r in named] == [
        ("u0", "Unknown", "Unknown"), ("u1", "Old", "Land"), ("u2", "Old", "Land"), ("u3", "New", "Land"), ("u4", "New", "Unknown")
    ]


def test_an_event_read_long_after_its_profile_was_replaced(spark, tmp_path):
    # Made up for the test: the purchase arrived after the first init, but is read after two later ones.
    feeds = {name: spark.createDataFrame([(k, v, 0, None)], schemas.LOOKUP_FEED) for name, k, v in (("platform_feed", "p", "Box"), ("country_feed", "c", "Land"))}
    kinds = {"init_events": schemas.INIT_EVENTS, "purchase_events": schemas.PURCHASE_EVENTS, "match_events": schemas.MATCH_EVENTS}
    init = lambda seq, time: ("init_events", [("u", seq, None, "init", time, "u", "c", "p")])
    for part, (name, rows) in enumerate([init(1, 0), init(10, 100), init(20, 200), ("purchase_events", [("u", 5, None, "in_app_purchase", 50, 1.0, "u", "gems")])]):
        for kind, schema in kinds.items():
            spark.createDataFrame(rows if kind == name else [], schema).write.parquet(f"{tmp_path}/{kind}/{part}")
        tables = {kind: S.read_stream_table(spark, f"{tmp_path}/{kind}/*", schema) for kind, schema in kinds.items()}
        start_events(tables, f"{tmp_path}/out", feeds, availableNow=True).awaitTermination()
    outcomes = spark.read.parquet(f"{tmp_path}/out/outcomes").where("event_type = 'purchase'").select("seq", "outcome").collect()
    assert [tuple(r) for r in outcomes] == [(5, "enriched")]


def test_events_that_arrive_at_once_are_streamed_where_they_are_stored(spark, tmp_path):
    # Made up for the test: the platform gets its name only after the player's init and purchase.
    rows = {
        "platform_feed": (schemas.LOOKUP_FEED, [("p", "Box", 5, None)]),
        "country_feed": (schemas.LOOKUP_FEED, [("c", "Land", 0, None)]),
        "init_events": (schemas.INIT_EVENTS, [("u", 1, None, "init", 10, "u", "c", "p")]),
        "purchase_events": (schemas.PURCHASE_EVENTS, [("u", 3, None, "in_app_purchase", 50, 1.0, "u", "gems")]),
        "match_events": (schemas.MATCH_EVENTS, []),
    }
    for name, (schema, stored) in rows.items():
        spark.createDataFrame(stored, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    again = S.side_output_reingestion_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert_same_rows(again, [("init", 1, "u", "bad_platform", "valid"), ("purchase", 3, "u", "no_init", "enriched")], "again")
    assert not (tmp_path / "out" / "live").exists()


def test_nothing_is_sent_again_when_all_events_were_accepted(spark, tmp_path):
    # Made up for the test: the names and the player's init are there before the purchase.
    rows = {
        "platform_feed": (schemas.LOOKUP_FEED, [("p", "Box", 0, None)]),
        "country_feed": (schemas.LOOKUP_FEED, [("c", "Land", 0, None)]),
        "init_events": (schemas.INIT_EVENTS, [("u", 1, None, "init", 10, "u", "c", "p")]),
        "purchase_events": (schemas.PURCHASE_EVENTS, [("u", 3, None, "in_app_purchase", 50, 1.0, "u", "gems")]),
        "match_events": (schemas.MATCH_EVENTS, []),
    }
    for name, (schema, stored) in rows.items():
        spark.createDataFrame(stored, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert S.side_output_reingestion_job(spark, str(tmp_path), f"{tmp_path}/out").collect() == []


def test_outputs_of_resent_events_read_only_their_rows(spark):
    # Made up for the test: the first purchase came before its player's init, which is known by now; "v" stays unknown.
    init = spark.createDataFrame([("u", 1, None, "init", 10, "u", "Land", "Box")], schemas.INIT_EVENTS)
    purchases = [("u", 0, None, "in_app_purchase", 50, 1.0, "u", "gems"), ("v", 2, None, "in_app_purchase", 50, 1.0, "v", "gems")]
    events = Q.typed_events(spark.createDataFrame(purchases, schemas.PURCHASE_EVENTS), spark.createDataFrame([], schemas.MATCH_EVENTS))
    names = spark.createDataFrame([], schemas.LOOKUP_FEED)
    result = judge_again(init.limit(0), events, init, names, names)
    assert [(r.seq, r.outcome) for r in result.outcomes().orderBy("seq").collect()] == [(0, "enriched"), (2, "no_init")]
    recovered = result.enriched_purchases()
    assert [(r.seq, r.country) for r in recovered.collect()] == [(0, "Land")]
    plan = recovered._jdf.queryExecution().executedPlan().toString()
    assert "outcome" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_the_stream_stores_every_event_once_by_outcome(spark, tmp_path):
    # Made up for the test: the second run knows the player and the names only from what the first one published.
    purchase = lambda seq, key, time: (key, seq, None, "in_app_purchase", time, 1.0, key, "gems")
    match = lambda seq, a, b: (a, seq, None, "match", 90, a, b, None, None, a, 1, 60)
    stored = {
        "platform_feed": (schemas.LOOKUP_FEED, [("p", "Box", 1, None)], []),
        "country_feed": (schemas.LOOKUP_FEED, [("c", "Land", 2, None)], []),
        "init_events": (schemas.INIT_EVENTS, [("u", 3, None, "init", 10, "u", "c", "p")], [("v", 13, None, "init", 20, "v", "c", "q")]),
        "purchase_events": (schemas.PURCHASE_EVENTS, [purchase(4, "u", 50)], [purchase(14, "u", 60), purchase(15, "u", 10), purchase(16, "v", 70)]),
        "match_events": (schemas.MATCH_EVENTS, [], [match(17, "u", "v"), match(18, "v", "u")]),
    }
    for part in (0, 1):
        for name, (schema, *parts) in stored.items():
            spark.createDataFrame(parts[part], schema).write.parquet(f"{tmp_path}/in/{name}/{part}")
        tables = {name: S.read_stream_table(spark, f"{tmp_path}/in/{name}/*", schema) for name, (schema, *_) in stored.items()}
        start_events(tables, f"{tmp_path}/out", availableNow=True).awaitTermination()
    found = [(kind, r.outcome, r.seq) for kind in ("init", "purchase", "match") for r in published(spark, f"{tmp_path}/out", kind).collect()]
    assert sorted(found) == [
        ("init", "bad_platform", 13), ("init", "valid", 3), ("match", "enriched", 17), ("match", "no_init", 18),
        ("purchase", "enriched", 4), ("purchase", "enriched", 14), ("purchase", "no_init", 16), ("purchase", "not_after_init", 15),
    ]
    # Beside the events there are only their outcomes and the names.
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"_checkpoint", "names", "init", "purchase", "match", "outcomes"}
