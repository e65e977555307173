"""Incremental daily reports against reports over all messages at once."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows
from stored_tables import data_dir
from gamepulse import batch_jobs, daily_jobs, schemas
from gamepulse.plans.activity import changed_days
from gamepulse.sinks.store import read_store
from gamepulse.sources.messages import read_bounded_topic

DAY = dt.timedelta(1)


def test_changed_days_are_merged_spans():
    day = lambda n: dt.date(2026, 1, 1) + n * DAY
    assert changed_days([], day(3)) == []
    assert changed_days([day(2)], None) == [(day(2), day(2))]
    assert changed_days([day(0), day(50)], day(45)) == [(day(0), day(29)), (day(46), day(50))]
    assert changed_days([day(0), day(20)], day(60)) == [(day(0), day(49))]
    assert changed_days([dt.date.max], day(0)) == [(day(1), dt.date.max)]


def test_active_players_equal_a_count_over_all_messages(spark, tmp_path):
    messages = read_bounded_topic(spark, data_dir("sf0.01"), schemas.TOPIC_INIT)
    starts = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (1, 9, 10, 25)]
    runs = list(zip(starts, [*starts[1:], dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)]))
    for start, end in [*runs, runs[1]]:  # the last one repeats an earlier run
        arrived = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
        daily_jobs.update_active_players(messages.where(arrived), start.date(), str(tmp_path))

    seen = defaultdict(set)
    for r in batch_jobs.decode_init(spark, data_dir("sf0.01")).where("_corrupt_record is null").collect():
        if r.date is not None and r.userId is not None:
            seen[r.country, r.platform, r.date].add(r.userId)
    last, want = max(day for *_, day in seen), []
    groups = {(c, p) for c, p, _ in seen}
    for c, p in groups:
        for day in {d + k * DAY for (c2, p2, d) in seen if (c2, p2) == (c, p) for k in range(30) if (last - d).days >= k}:
            counts = [len(set().union(*(seen.get((c, p, day - k * DAY), set()) for k in range(n)))) for n in (1, 7, 30)]
            want.append((dt.datetime.combine(day, dt.time()), c, p, *counts))
    columns = ["timestamp", "country", "platform", "daily", "weekly", "monthly"]
    assert_same_rows(read_store(spark, f"{tmp_path}/report", columns).collect(), want, "active players")


def test_caught_up_report_equals_the_full_one(spark, tmp_path):
    root = data_dir("sf0.01")
    full = batch_jobs.daily_users_job(spark, root).collect()
    first = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    assert_same_rows(daily_jobs.daily_users_catchup_job(spark, root, start=first).collect(), full, "from the start")
    start = daily_jobs.DEFAULT_CATCH_UP_FROM
    messages = read_bounded_topic(spark, root, schemas.TOPIC_INIT)
    daily_jobs.catch_up_daily_users(messages.where(F.col("timestamp") < F.lit(start)), first, str(tmp_path))
    daily_jobs.catch_up_daily_users(messages, start, str(tmp_path))
    stored = read_store(spark, f"{tmp_path}/report", ["timestamp", "country", "platform", "numberOfUsers"])
    assert_same_rows(stored.collect(), full, "older report and new days")
