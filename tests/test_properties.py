"""Laws that hold for any input: splits cover their input, lookups keep the
row count, breakdowns add up and every event gets exactly one outcome."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stored_tables import data_dir
from gamepulse import batch_jobs as B
from gamepulse.operators.lookup import lookup_join
from gamepulse.operators.split import split_by_rule

SPARK_SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

ids = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " b", "c", ""]))
values = st.one_of(st.none(), st.integers(-3, 3))


@SPARK_SETTINGS
@given(rows=st.lists(st.tuples(ids, values), max_size=25))
def test_split_halves_cover_the_input(spark, rows):
    df = spark.createDataFrame(rows, "id string, v int")
    # The rule is null whenever v is null: such rows must land on the failed side.
    passed, failed = split_by_rule(df, F.col("v") > 0)
    got_passed, got_failed = Counter(map(tuple, passed.collect())), Counter(map(tuple, failed.collect()))
    assert got_passed + got_failed == Counter(rows)
    assert all(v is not None and v > 0 for _, v in got_passed)
    assert all(v is None or v <= 0 for _, v in got_failed)


@SPARK_SETTINGS
@given(
    events=st.lists(st.tuples(ids, values), max_size=25),
    table=st.lists(st.tuples(ids, st.text(alphabet="xyz", max_size=2)), max_size=10),
)
def test_lookup_keeps_the_row_count(spark, events, table):
    e = spark.createDataFrame(events, "id string, v int")
    t = spark.createDataFrame(table, "key string, value string")
    out = lookup_join(e, t, F.col("id"), prefix="t_").collect()
    assert len(out) == len(events)
    # A key held by several table rows resolves to one value: the greatest.
    best = {}
    for k, v in table:
        if k is not None:
            best[k] = max(best.get(k, v), v)
    assert Counter((r.id, r.v, r.t_value) for r in out) == Counter(
        (k, v, best.get(k) if k is not None else None) for k, v in events
    )


def test_country_breakdowns_add_up(spark):
    for folder in ("sf0.01", "odd"):
        rows = B.report_reconciliation(spark, data_dir(folder)).collect()
        assert rows and all(r.balanced for r in rows), folder


def test_every_event_gets_one_outcome(spark):
    root = data_dir("odd")
    outcomes = B.event_outcomes(spark, root)
    got = Counter((r.event_type, r.seq) for r in outcomes.collect())
    want = Counter()
    for event_type, table in (("init", "init_events"), ("purchase", "purchase_events"), ("match", "match_events")):
        for r in spark.read.parquet(f"{root}/{table}.parquet").select("seq").collect():
            want[(event_type, r.seq)] += 1
    assert got == want
