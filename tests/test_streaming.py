"""Streams equal their batch definitions, across restarts and retries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from stored_tables import data_dir
from gamepulse import batch_jobs as B
from gamepulse.plans import decode as D
from gamepulse.sources.tables import read_table
from gamepulse.streaming import jobs as S

ROOT = "sf0.001"
DELAY = dt.timedelta(minutes=10)


def _closed(report, max_time_ms):
    cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=max_time_ms) - DELAY
    return [r for r in report if r.timestamp + dt.timedelta(minutes=1) <= cutoff]


def _decoded_batch(spark, root, topic):
    msgs = read_table(spark, root, "wire_messages")
    return D.well_formed(D.decode_messages(msgs, topic, keep_reason=True)).where(F.col("time").isNotNull())


def test_restarts_change_nothing(spark):
    root = data_dir(ROOT)
    assert_same_rows(
        S.stream_checkpoint_resume(spark, root).collect(), S.match_country_minute_job(spark, root).collect(), "resume"
    )
    assert_same_rows(
        S.sink_report_stream(spark, root).collect(), S.purchase_minute_job(spark, root).collect(), "sink"
    )


def test_source_stream_delivers_every_message_once(spark):
    root = data_dir(ROOT)
    assert_same_rows(S.source_stream(spark, root).collect(), read_table(spark, root, "wire_messages").collect(), "copy")


def test_watermark_and_tumbling_windows(spark):
    root = data_dir(ROOT)
    purchases = read_table(spark, root, "purchase_events")
    counts = S.tumbling_counts(purchases).collect()
    assert_same_rows(S.stream_tumbling_window(spark, root).collect(), counts, "tumbling")
    max_time = purchases.agg(F.max("time")).first()[0]
    closed = [(r.window_start, r.purchases) for r in counts if r.window_end <= dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=max_time) - DELAY]
    assert_same_rows(S.stream_watermark(spark, root).collect(), closed, "watermark")


def test_validation_stream_equals_batch(spark):
    root = data_dir(ROOT)
    want = B.event_outcomes(spark, root).collect()
    assert_same_rows(S.quality_enrichment_stream_job(spark, root).collect(), want, "stream")
    assert_same_rows(S.stream_batch_retry(spark, root).collect(), want, "retry")


def test_profile_state_equals_latest_profile(spark):
    root = data_dir(ROOT)
    assert_same_rows(S.profile_state_stream(spark, root).collect(), B.latest_profile(spark, root).collect(), "profiles")


def test_live_reports_equal_closed_minute_purchases(spark):
    root = data_dir(ROOT)
    enriched = B._enriched_purchases(spark, root)
    max_time = enriched.agg(F.max("time")).first()[0]
    want = _closed(B.minute_purchases(spark, root).collect(), max_time)
    assert_same_rows(S.live_minute_reports(spark, root).collect(), want, "live")
