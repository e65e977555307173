"""Plan shape: lookups broadcast, no Python in the plan, no cartesian product."""

import pytest

from stored_tables import data_dir
from gamepulse import batch_jobs as B


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


# Queries planned lazily over the stored tables (jobs that write return
# their output read back, whose plan is a scan).
LAZY_QUERIES = [
    "validate_event_time",
    "enrich_purchase",
    "enrich_match",
    "identity_mismatches",
    "reject_summary",
    "minute_purchases",
    "minute_match_users",
    "profile_history",
    "daily_users",
    "contract_violation_summary",
    "decode_match",
]

# The validation and enrichment of one event type take one as-of window.
ONE_WINDOW = ["validate_event_time", "enrich_purchase", "enrich_match", "minute_purchases", "minute_match_users"]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_have_no_pair_joins_and_no_python(spark, capsys, name):
    plan = _plan(getattr(B, name)(spark, data_dir("sf0.001")), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    if name in ONE_WINDOW:
        assert sum(1 for line in plan.splitlines() if line.startswith("(") and ") Window" in line) == 1


def test_lookups_are_broadcast(spark, capsys):
    plan = _plan(B.validate_init(spark, data_dir("sf0.001")), capsys)
    assert plan.count("BroadcastHashJoin") >= 2


def test_minute_report_prunes_columns(spark, capsys):
    plan = _plan(B.minute_purchases(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("arrived_at" not in s and "eventType" not in s for s in schemas)
    assert any("purchaseValue" in s and "productId" not in s for s in schemas)


def test_profile_lookups_shuffle_the_ids_once(spark, capsys):
    plan = _plan(B.enrich_match(spark, data_dir("sf0.001")), capsys)
    assert len([line for line in plan.splitlines() if "hashpartitioning(_k#" in line]) == 1
