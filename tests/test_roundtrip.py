"""Writers and readers checked by round trips.

JSON encoders must decode to the very rows they encoded, explicit nulls
included; topic and report writers must publish exactly their input;
retention must keep exactly the rows a plain filter keeps; the typed reader
returns the stored rows and refuses a table whose column types changed.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same_rows
from stored_tables import data_dir
from gamepulse import batch_jobs as B
from gamepulse import schemas
from gamepulse.session import job_folder
from gamepulse.sinks.store import drop_rows_before, write_by_day


def _match_json_schema() -> T.StructType:
    return T.StructType([schemas.MATCH_EVENTS[c] for c in B.MATCH_JSON_FIELDS])


def test_encode_json_round_trip_keeps_nulls(spark):
    root = data_dir("odd")
    encoded = B.encode_json(spark, root)
    decoded = encoded.select("seq", F.from_json("json", _match_json_schema()).alias("m")).select(
        "seq", "m.*"
    )
    stored = spark.read.parquet(f"{root}/match_events.parquet").select("seq", *B.MATCH_JSON_FIELDS)
    assert_same_rows(decoded.collect(), stored.collect(), "encode_json")
    # Every field is written, a null one as an explicit null.
    missing_b = encoded.join(stored.where(F.col("userBPostmatchInfo").isNull()).select("seq"), "seq")
    texts = [r.json for r in missing_b.collect()]
    assert texts, "the odd tables hold matches without B's post-match info"
    assert all('"userBPostmatchInfo":null' in t for t in texts)


def test_sink_topic_publishes_each_validated_purchase_once(spark):
    root = data_dir("odd")
    published = B.sink_topic(spark, root)
    payload = T.StructType([schemas.PURCHASE_EVENTS[c] for c in B.PURCHASE_JSON_FIELDS])
    decoded = published.select(
        "seq",
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), payload).alias("p"),
    ).select("seq", "key", "p.*")
    verdicts = B.validate_event_time(spark, root).where(
        (F.col("event_type") == "purchase") & F.col("reject_reason").isNull()
    )
    purchases = spark.read.parquet(f"{root}/purchase_events.parquet")
    # Repeated rows share seq: pair verdicts and purchases row for row.
    accepted = purchases.join(verdicts.select("seq").distinct(), "seq").select(
        "seq", "key", *B.PURCHASE_JSON_FIELDS
    )
    assert_same_rows(decoded.collect(), accepted.collect(), "sink_topic")


def test_lookup_publish_job_publishes_the_current_tables(spark):
    root = data_dir("odd")
    published = B.lookup_publish_job(spark, root)
    current = B.source_lookup_table(spark, root).select(
        F.when(F.col("feed") == "platform", "platforms").otherwise("countries").alias("topic"),
        "key",
        "value",
    )
    assert_same_rows(published.collect(), current.collect(), "lookup_publish_job")


def test_retention_keeps_exactly_the_recent_minute_rows(spark):
    # Made-up report rows around the thirty-day cutoff.
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    stamps = [as_of - dt.timedelta(days=d, seconds=s) for d in (29, 30, 31) for s in (-1, 0, 1)]
    store = job_folder(spark, "retention-test")
    minute_rows = spark.createDataFrame([(t, 1.0) for t in stamps], "timestamp timestamp, totalPurchaseValue double")
    daily_rows = spark.createDataFrame([(t, 3) for t in stamps], "timestamp timestamp, numberOfUsers long")
    for name in B.MINUTE_REPORTS:
        write_by_day(minute_rows, f"{store}/report={name}")
    write_by_day(daily_rows, f"{store}/report=daily_users")

    B.expire_reports(spark, store, as_of)
    B.expire_reports(spark, store, as_of)

    cutoff = as_of - dt.timedelta(days=30)
    expected = [t.timestamp() for t in stamps if t >= cutoff]
    for name in B.MINUTE_REPORTS:
        kept = spark.read.parquet(f"{store}/report={name}").select(F.unix_timestamp("timestamp").alias("s"))
        assert sorted(r.s for r in kept.collect()) == sorted(expected), name
    daily = spark.read.parquet(f"{store}/report=daily_users").count()
    assert daily == len(stamps)


def test_expiry_rewrites_only_the_day_of_the_cutoff(spark):
    # Made-up rows, one every eight hours, one without a time.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    stamps = [start + dt.timedelta(hours=8 * i) for i in range(12)]
    store = job_folder(spark, "expiry-test")
    write_by_day(spark.createDataFrame([(t,) for t in [*stamps, None]], "timestamp timestamp"), store)

    def files(day: str) -> list[str]:
        return sorted(f for f in os.listdir(f"{store}/day={day}") if f.startswith("part-"))

    later = files("2026-03-03"), files("2026-03-04")
    cutoff = start + dt.timedelta(days=1, hours=8)
    drop_rows_before(spark, store, cutoff)
    kept = spark.read.parquet(store).select(F.unix_timestamp("timestamp").alias("s")).collect()
    assert sorted(r.s for r in kept) == [t.timestamp() for t in stamps if t >= cutoff]
    at_cut = files("2026-03-02")
    drop_rows_before(spark, store, cutoff)
    assert (files("2026-03-03"), files("2026-03-04")) == later and files("2026-03-02") == at_cut
    drop_rows_before(spark, store, start + dt.timedelta(days=9))
    assert spark.read.parquet(store).isEmpty()


def test_timeseries_documents_flatten_to_the_report(spark):
    root = data_dir("odd")
    docs = B.timeseries_document(spark, root)
    assert docs.columns == ["timestamp", "metadata"]
    flat = docs.select("timestamp", "metadata.country", "metadata.countryRevenue")
    report = B.minute_revenue_by_country(spark, root).select("timestamp", "country", "countryRevenue")
    assert_same_rows(flat.collect(), report.collect(), "timeseries_document")


def test_typed_match_events_are_the_stored_rows(spark):
    root = data_dir("odd")
    got = B.source_typed_events(spark, root)
    stored = spark.read.parquet(f"{root}/match_events.parquet").select(*got.columns)
    assert_same_rows(got.collect(), stored.collect(), "source_typed_events")


def test_typed_read_fails_on_a_changed_column_type(spark):
    # A made-up match table whose gameTier is stored as text.
    root = job_folder(spark, "typed-read-test")
    stored = spark.read.parquet(f"{data_dir('odd')}/match_events.parquet")
    stored.withColumn("gameTier", F.col("gameTier").cast("string")).write.parquet(f"{root}/match_events.parquet")
    with pytest.raises(ValueError, match="gameTier"):
        B.source_typed_events(spark, root)
