"""Batch jobs replace the outputs of an earlier run; broken input does not stop them."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from gamepulse import batch_jobs as B
from gamepulse import schemas
from gamepulse.functions.time import event_date, event_timestamp, minute_start
from gamepulse.plans import contracts as C
from gamepulse.plans import decode as D
from gamepulse.plans import enrichment as E
from gamepulse.session import job_folder
from gamepulse.streaming import jobs as S
from stored_tables import data_dir

HUGE = 9223372036854775807


@pytest.mark.parametrize(
    "job", [B.clean_init, B.lookup_publish_job, B.quality_job, B.enrichment_job, B.wire_quarantine, B.route_rejected_events]
)
def test_a_rerun_replaces_the_outputs(spark, job):
    out = job_folder(spark, "rerun")
    job(spark, data_dir("sf0.001"), out=out)
    again = job(spark, data_dir("odd"), out=out)
    assert_same_rows(again.collect(), job(spark, data_dir("odd")).collect(), job.__name__)


# Made up for the test: text after or instead of one JSON document.
BROKEN = ["{} x", "{}{}", "{},", "{}] x", '{},"1"', "", "[{}]"]


def test_text_after_a_document_is_no_document(spark):
    rows = spark.createDataFrame([(i, "init", t) for i, t in enumerate(BROKEN)], "msg_id long, channel string, body string")
    assert [r.violations for r in C.check_contract(rows, "init").collect()] == [["$"]] * len(BROKEN)
    messages = rows.select(
        F.lit(schemas.TOPIC_INIT).alias("topic"), F.lit(0).alias("partition"), F.col("msg_id").alias("offset"),
        F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"),
    )
    reasons = D.decode_messages(messages, schemas.TOPIC_INIT, keep_reason=True).select("_reason").distinct().collect()
    assert [r[0] for r in reasons] == ["not_json"]


def test_times_out_of_range_have_no_timestamp(spark):
    times = spark.createDataFrame([(HUGE,), (-HUGE,), (0,)], "time long")
    got = times.select(event_timestamp("time"), event_date("time"), minute_start("time")).collect()
    assert [[v is None for v in r] for r in got] == [[True] * 3, [True] * 3, [False] * 3]


def _purchase_message(offset, time, arrival):
    # Made up for the test.
    value = f'{{"eventType":"in_app_purchase","time":{time},"purchaseValue":1.0,"userId":"u","productId":"p","country":"c"}}'
    return (schemas.TOPIC_PURCHASE, 0, offset, arrival, b"u", value.encode())


def test_late_purchases_are_counted_one_by_one(spark):
    minute, hour = 60_000, 3_600_000
    early = [_purchase_message(i, hour + i * minute, i) for i in range(50)]
    late = [_purchase_message(100 + i, hour + i, 100 + i) for i in range(7)]
    open_ = [_purchase_message(200 + i, 2 * hour + i, 200 + i) for i in range(43)]
    broken = [_purchase_message(300, HUGE, 1)]
    shape = "topic string, partition int, offset long, arrival long, key binary, value binary"
    rows = spark.createDataFrame(early + late + open_ + broken, shape)
    messages = rows.select("topic", "partition", "offset", F.timestamp_seconds("arrival").alias("timestamp"), "key", "value")
    got = S.late_data_report(messages, job_folder(spark, "late"), parts=2).collect()
    assert {r.late_rows_dropped for r in got} == {7}
    assert sum(r.purchases for r in got) == 50


def test_backfill_writes_what_the_single_jobs_write(spark):
    root, out = data_dir("odd"), job_folder(spark, "backfill")
    B.history_backfill(spark, root, out=f"{out}/backfill")
    B.quality_job(spark, root, out=f"{out}/single")
    B.enrichment_job(spark, root, out=f"{out}/single")
    sides = ["in_app_purchase_enriched_side_output", "match_enriched_side_output"]
    for name in [*sides, *(f"{t}_{o}" for t in ("init", "purchase", "match") for o in ("validated", "side_output"))]:
        one, other = (spark.read.parquet(f"{out}/{folder}/{name}") for folder in ("backfill", "single"))
        assert one.columns == other.columns and {"eventType"} <= set(one.columns), name
        assert_same_rows(one.collect(), other.collect(), name)


def test_backfill_reads_only_the_events_that_an_output_holds(spark):
    root, folder = data_dir("odd"), job_folder(spark, "backfill")
    counts = {r.report: r.rows for r in B.history_backfill(spark, root, out=folder).collect()}
    for name in B.REPORTS:
        report = spark.read.parquet(f"{folder}/reports/{name}")
        assert counts[name] == report.count()
        assert_same_rows(report.collect(), getattr(B, name)(spark, root).collect(), name)

    events, judged = spark.read.parquet(f"{folder}/events"), B._pipeline(spark, root).events
    assert_same_rows(events.select(judged.columns).collect(), judged.collect(), "events")
    p = E.PipelineResult(inits=events, events=E.judged_by_outcome(events))
    for rows in (p.enriched_purchases(), p.unmatched_matches()):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "outcome" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
