"""Daily batch jobs that bring stored reports up to date with new messages only.

Both read init messages and set malformed ones aside with their raw text. Running one again for the
same messages writes the same files again and changes no report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.batch_jobs import UTC, daily_report_from_messages
from gamepulse.functions.time import day_start, utc_date
from gamepulse.plans import decode as D
from gamepulse.plans.activity import active_players, changed_days
from gamepulse.session import job_folder
from gamepulse.sinks.store import read_store, replace_output, stage, write_by_day
from gamepulse.sources.messages import read_bounded_topic

DEFAULT_CATCH_UP_FROM = dt.datetime(2026, 3, 28, tzinfo=UTC)
ACTIVITY = "country string, platform string, userId string, run date, day date"


def catch_up_daily_users(messages: DataFrame, start: dt.datetime, folder: str) -> DataFrame:
    """Count the days anew that messages since ``start`` fall in, and replace them in the report below ``folder``.

    ``messages`` holds all init messages, as a day needs its older ones too. Returns the new rows.
    """
    new = D.decode_messages(messages.where(F.col("timestamp") >= F.lit(start)), schemas.TOPIC_INIT, keep_reason=True)
    malformed = new.where(F.col("_reason").isNotNull()).select("partition", "offset", "_id", "_reason", "_corrupt_record")
    replace_output(malformed, f"{folder}/quarantine")
    days = D.well_formed(new).select(day_start("time").alias("affected")).distinct()
    report, _ = daily_report_from_messages(messages)
    affected = report.join(days, F.col("timestamp").eqNullSafe(F.col("affected")), "left_semi")
    rows = stage(affected, job_folder(messages.sparkSession, "catch-up-staging"))
    write_by_day(rows, f"{folder}/report")
    return rows


def daily_users_catchup_job(
    spark: SparkSession, root: str, out: str | None = None, start: dt.datetime = DEFAULT_CATCH_UP_FROM
) -> DataFrame:
    """The daily users report of every day that a message since ``start`` belongs to."""
    messages = read_bounded_topic(spark, root, schemas.TOPIC_INIT)
    return catch_up_daily_users(messages, start, out or job_folder(spark, "daily_users_catchup"))


def update_active_players(messages: DataFrame, run: dt.date, folder: str) -> None:
    """Add one run's init messages to the stored activity and renew the report days that they change.

    Older messages are not read again. What a run adds is a folder of its own, which a repeated
    run replaces; its report follows from the stored activity alone.
    """
    spark = messages.sparkSession
    decoded = D.decode_messages(messages, schemas.TOPIC_INIT, keep_reason=True)
    malformed = decoded.where(F.col("_reason").isNotNull()).select("partition", "offset", "_id", "_reason", "_corrupt_record")
    replace_output(malformed, f"{folder}/quarantine/run={run}")
    seen = D.well_formed(decoded).where(F.col("userId").isNotNull() & F.col("date").isNotNull())
    seen = seen.select("country", "platform", "userId", F.col("date").alias("day")).distinct()
    seen.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/activity/run={run}")

    activity = spark.read.schema(ACTIVITY).parquet(f"{folder}/activity")
    own = F.col("run") == F.lit(run)
    # One row per day of this run, and the last day of all others.
    new = [r.day for r in activity.where(own).select("day").distinct().collect()]
    before = activity.where(~own).agg(F.max("day")).first()[0]
    if spans := changed_days(new, before):
        write_by_day(active_players(activity, spans), f"{folder}/report")


def active_players_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct players of each day and of the 7 and 30 days that end with it, from one run per day of arrival."""
    folder = out or job_folder(spark, "active_players")
    messages = read_bounded_topic(spark, root, schemas.TOPIC_INIT)
    for (run,) in sorted(messages.select(utc_date("timestamp")).distinct().collect()):
        start = dt.datetime(run.year, run.month, run.day, tzinfo=UTC)
        arrived = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(1)))
        update_active_players(messages.where(arrived), run, folder)
    return read_store(spark, f"{folder}/report", ["timestamp", "country", "platform", "daily", "weekly", "monthly"])
