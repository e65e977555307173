"""Repair of stored minute reports that lack messages which came too late for their stream.

A stream drops a message once the watermark has passed the end of its minute. What it dropped
follows from the messages themselves: each day's arrivals are held against the latest event time
of the days before. Only report rows that such a message belongs to are counted anew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.time import event_timestamp, minute_start, utc_date
from gamepulse.plans.decode import decode_text, well_formed
from gamepulse.session import job_folder
from gamepulse.sinks.store import stage, write_by_day
from gamepulse.streaming import minute_jobs as M


class MinuteReport(NamedTuple):
    """How a report is computed; ``country`` is the message field that its rows are split by, if any."""

    topic: str
    build: object
    measure: str
    country: str | None = None

    @property
    def keys(self) -> list[str]:
        return ["timestamp", "country"] if self.country else ["timestamp"]


REPORTS = {
    "purchase_minute_job": MinuteReport(schemas.TOPIC_PURCHASE, M.purchase_minute_report, "totalPurchaseValue"),
    "purchase_country_minute_job": MinuteReport(
        schemas.TOPIC_PURCHASE, M.purchase_country_minute_report, "countryRevenue", "country"
    ),
    "match_minute_job": MinuteReport(schemas.TOPIC_MATCH, M.match_minute_report, "distinctMatchUserIds"),
    "match_country_minute_job": MinuteReport(
        schemas.TOPIC_MATCH, M.match_country_minute_report, "matchesByCountry", "countryA"
    ),
}


def closed_before(newest: Column) -> Column:
    """Whether the row's ``minute`` was closed once event time had reached ``newest``."""
    return F.col("minute") + F.expr("INTERVAL 1 MINUTE") <= newest - F.expr(f"INTERVAL {M.DELAY}")


def arrivals(messages: DataFrame, topic: str) -> DataFrame:
    """Decoded messages of ``topic`` that have a time, with their ``minute`` and whether they came ``late``.

    The stream is taken to read one UTC day of arrivals (the messages' ``timestamp``) at a time,
    those without a time of arrival first. The decoded rows are written once, for all reports on the topic.
    """
    texts = messages.where(F.col("topic") == topic).select(
        utc_date("timestamp").alias("arrived"), F.col("value").cast("string").alias("_text")
    )
    rows = well_formed(decode_text(texts, "_text", schemas.TOPIC_PAYLOADS[topic])).drop("_corrupt_record")
    rows = rows.withColumn("timestamp", event_timestamp("time")).where(F.col("timestamp").isNotNull())
    rows = stage(rows.withColumn("minute", minute_start("time")), job_folder(messages.sparkSession, "arrivals"))
    # One row per day of arrivals, so one task holds them with ease.
    days = rows.groupBy("arrived").agg(F.max("timestamp").alias("newest"))
    earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("arrived").alias("day_read"), F.max("newest").over(earlier).alias("seen_before"))
    marked = rows.join(F.broadcast(days), F.col("arrived").eqNullSafe(F.col("day_read")))
    return marked.withColumn("late", F.coalesce(closed_before(F.col("seen_before")), F.lit(False))).drop("day_read", "seen_before")


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    found = F.lit(True)
    for key in keys:
        found = found & left[key].eqNullSafe(right[key])
    return found


def repair_report(name: str, rows: DataFrame, store: str) -> DataFrame:
    """Count anew every row of the report ``name`` that has late messages, and put it into ``store``.

    ``rows`` comes from ``arrivals``; ``store`` is the report, partitioned by ``day``. Days without late
    messages are neither read nor written. Returns the keys, and the measure before (``stored``, null
    where the row was missing) and after (``repaired``).
    """
    spark, report = rows.sparkSession, REPORTS[name]
    country = {"country": F.col(report.country)} if report.country else {}
    keyed = {"timestamp": F.col("minute"), **country}
    late = rows.where("late").select(*[c.alias(k) for k, c in keyed.items()]).distinct()
    late = stage(late, job_folder(spark, "late-rows"))

    wanted = late.select(*[F.col(k).alias(f"late_{k}") for k in report.keys])
    touched = F.lit(True)
    for key, column in keyed.items():
        touched = touched & column.eqNullSafe(F.col(f"late_{key}"))
    fresh = stage(report.build(rows.join(wanted, touched, "left_semi")), job_folder(spark, "repaired-rows"))

    schema = spark.createDataFrame([], fresh.schema).schema.add("day", "date")
    stored = spark.read.schema(schema).parquet(store)
    days = late.select(utc_date("timestamp").alias("day")).distinct()
    stored = stage(stored.join(days, "day", "left_semi").drop("day"), job_folder(spark, "stored-rows"))

    write_by_day(stored.join(late, _same(stored, late, report.keys), "left_anti").unionByName(fresh), store)
    before = stored.select(*report.keys, F.col(report.measure).cast("double").alias("stored"))
    return fresh.join(before, _same(fresh, before, report.keys), "left").select(
        F.lit(name).alias("report"),
        fresh["timestamp"],
        (fresh["country"] if report.country else F.lit(None).cast("string")).alias("country"),
        "stored",
        fresh[report.measure].cast("double").alias("repaired"),
    )


def repair_late_data(messages: DataFrame, stores: dict[str, str]) -> DataFrame:
    """Repair the reports in ``stores`` (name to folder) from all ``messages``; one row per row counted anew.

    Afterwards each report is as if no message had come late. Another run finds the same values.
    """
    topics = {topic: arrivals(messages, topic) for topic in dict.fromkeys(REPORTS[name].topic for name in stores)}
    found = None
    for name, store in stores.items():
        repaired = repair_report(name, topics[REPORTS[name].topic], store)
        found = repaired if found is None else found.union(repaired)
    return found
