"""The sliced as-of join equals a brute-force search, hot keys included."""

import random

import pytest

from gamepulse.operators.asof import Spans, as_of_join


def _data(seed=7):
    rng = random.Random(seed)
    keys = ["hot"] * 30 + ["k1", "k2", "k3", None]
    seqs = rng.sample(range(1, 2000), 600)
    table, events = [], []
    for s in seqs[:150]:
        table.append((rng.choice(keys[:-1]), s, f"v{s}"))
    for s in seqs[150:]:
        events.append((rng.choice(keys), s, rng.random()))
    # exact repeats of events share their seq
    events += events[:20]
    # a table row and an event of the same key may never share seq; equal
    # seqs across keys are fine
    return table, events


def _brute(table, events):
    out = []
    for k, s, x in events:
        best = None
        for tk, ts, v in table:
            if k is not None and tk == k and ts < s and (best is None or ts > best[0]):
                best = (ts, v)
        out.append((k, s, x, best[1] if best else None))
    return sorted(out, key=repr)


def test_as_of_join_matches_brute_force(spark):
    table, events = _data()
    t = spark.createDataFrame(table, "key string, seq bigint, value string")
    e = spark.createDataFrame(events, "user string, seq bigint, x double")
    want = _brute(table, events)
    for hot in (1_000_000, 10, 3):
        got = as_of_join(e, t, event_key="user", values=["value"], into="hit", hot_key_rows=hot)
        rows = sorted(((r.user, r.seq, r.x, r.hit.value if r.hit else None) for r in got.collect()), key=repr)
        assert rows == want, f"hot_key_rows={hot}"


def test_distinct_events_gives_one_row_per_distinct_event(spark):
    table, events = _data(seed=11)
    t = spark.createDataFrame(table, "key string, seq bigint, value string")
    e = spark.createDataFrame(events, "user string, seq bigint, x double")
    want = sorted(set(_brute(table, events)), key=repr)
    for hot in (1_000_000, 3):
        got = as_of_join(
            e, t, event_key="user", values=["value"], into="hit", hot_key_rows=hot, distinct_events=True
        )
        rows = sorted(((r.user, r.seq, r.x, r.hit.value if r.hit else None) for r in got.collect()), key=repr)
        assert rows == want, f"hot_key_rows={hot}"


@pytest.mark.parametrize("slice_rows", [1, 3, 1_000])
def test_spans_find_the_last_row_before_each_event(spark, slice_rows):
    # Made up for the test: one key has a long history, with copies; some keys and order values are null.
    rng = random.Random(slice_rows)
    table = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(40)])) for _ in range(60)]
    events = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(45)])) for i in range(300)]
    stored = spark.createDataFrame([(k, s, s) for k, s in table], "key string, seq long, value long")
    found = Spans(stored, ["value"], slice_rows=slice_rows).look_up(
        spark.createDataFrame(events, "id long, player string, seq long"), "player", "then"
    )
    before = lambda player, seq: [s for k, s in table if None not in (player, seq, s) and k == player and s < seq]
    want = [(i, player, seq, max(before(player, seq), default=None)) for i, player, seq in events]
    assert sorted((r.id, r.player, r.seq, r.then and r.then.value) for r in found.collect()) == want
