"""Lookup changelogs as tables.

A lookup feed is a changelog of ``(key, value, seq, arrived_at)`` rows: the
row of greatest ``seq`` per key wins, and a null value deletes the key until
a later row adds it again. The snapshot is one hash aggregate with map-side
partial aggregation, so a key that is updated very often never lands whole in
one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_snapshot(feed: DataFrame, as_of: _dt.datetime | Column | None = None) -> DataFrame:
    """``(key, value)`` per key whose latest row has a non-null value.

    With ``as_of``, only rows that arrived at or before that instant count,
    which reconstructs the table as it stood then.
    """
    rows = feed
    if as_of is not None:
        bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
        rows = rows.where(F.col("arrived_at") <= bound)
    latest = rows.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("latest"))
    return latest.where(F.col("latest.value").isNotNull()).select(
        "key", F.col("latest.value").alias("value")
    )


def lookup_tables(platform_feed: DataFrame, country_feed: DataFrame, as_of=None) -> DataFrame:
    """Both snapshots in one table: ``(feed, key, value)``."""
    return lookup_snapshot(platform_feed, as_of).select(
        F.lit("platform").alias("feed"), "key", "value"
    ).unionByName(
        lookup_snapshot(country_feed, as_of).select(F.lit("country").alias("feed"), "key", "value")
    )
