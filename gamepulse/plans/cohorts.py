"""Player cohorts: who starts together, and how many of them return and buy later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.time import event_date

COHORT = ["cohort_day", "country", "platform"]


def player_cohorts(valid: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per cohort and day since its start: its size, active players, buyers and revenue.

    ``valid`` holds the valid inits and ``accepted`` the accepted purchases and matches, with
    ``event_type`` and ``purchaseValue``. A player starts with the valid init of the smallest time.
    Events are first reduced to one row per player and day.
    """
    inits = valid.where(F.col("key").isNotNull())
    first = F.min(F.struct("time", "seq", "country", "platform")).alias("first")
    starts = inits.groupBy("key").agg(first).select(
        "key", event_date("first.time").alias("cohort_day"), "first.country", "first.platform"
    )
    nothing = F.lit(None).cast("double").alias("paid")
    is_purchase = F.col("event_type") == "purchase"
    events = inits.select("key", event_date("time").alias("day"), F.lit(False).alias("bought"), nothing).union(
        accepted.select("key", event_date("time"), is_purchase, F.when(is_purchase, F.col("purchaseValue")))
    )
    days = events.groupBy("key", "day").agg(F.bool_or("bought").alias("bought"), F.sum("paid").alias("paid"))
    seen = days.join(starts, "key").groupBy(*COHORT, F.date_diff("day", "cohort_day").alias("day_number"))
    counted = seen.agg(
        F.count(F.lit(1)).alias("active"), F.count_if("bought").alias("buyers"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue")
    )
    sizes = starts.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("players"))
    return counted.join(sizes, COHORT).select(*COHORT, "day_number", "players", "active", "buyers", "revenue")
