"""Active players per day, week and month from a stored record of who was seen when.

The record holds one row per day, country, platform and player. It is a set: adding days, or
the same day again, never changes what it says about others, so a run adds its own rows and
reads only the days that its reports cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The reported measures and the number of days that each looks back on, its own day included.
WIDTHS = {"daily": 1, "weekly": 7, "monthly": 30}
LONGEST = max(WIDTHS.values())

Span = tuple[dt.date, dt.date]


def changed_days(seen: list[dt.date], before: dt.date | None) -> list[Span]:
    """The spans of report days that new activity on the days ``seen`` changes, ascending and apart.

    ``before`` is the last day known earlier. Reports end with the last day of all, so the days
    since then are new as well.
    """
    if not seen:
        return []
    last = max(seen) if before is None else max(before, *seen)
    later = lambda day, days: last if (last - day).days <= days else day + dt.timedelta(days)
    spans = [(day, later(day, LONGEST - 1)) for day in seen]
    if before is not None and before < last:
        spans.append((before + dt.timedelta(1), last))
    merged: list[Span] = []
    for first, end in sorted(spans):
        if merged and (first - merged[-1][1]).days <= 1:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _within(day: str, spans: list[Span], back: int = 0):
    """Whether a day lies in one of the spans, each begun ``back`` days earlier."""
    found = F.lit(False)
    for first, end in spans:
        found |= (F.col(day) >= F.date_sub(F.lit(first), back)) & (F.col(day) <= F.lit(end))
    return found


def active_players(activity: DataFrame, spans: list[Span]) -> DataFrame:
    """``timestamp, country, platform, daily, weekly, monthly`` for the report days in ``spans``.

    ``activity`` has ``day, country, platform, userId``; rows may repeat. A player who is seen on
    a day counts from then on for as many days as the measure looks back, or until seen
    again. So every player adds a few rises and falls, which are summed per day before they
    are shuffled; no player is copied to each of 30 days.
    """
    who = ["country", "platform"]
    known = activity.where(_within("day", spans, LONGEST - 1))
    players = known.groupBy(*who, "userId").agg(F.array_sort(F.collect_set("day")).alias("days"))

    def changes(day, place):
        again = F.get("days", place + 1)
        rise = F.struct(day.alias("day"), *[F.lit(1).alias(name) for name in WIDTHS])
        falls = [
            F.struct(
                F.least(F.date_add(day, width), again).alias("day"),
                *[F.lit(-1 if name == measure else 0).alias(name) for name in WIDTHS],
            )
            for measure, width in WIDTHS.items()
        ]
        return F.array(rise, *falls)

    changed = players.select(*who, F.inline(F.flatten(F.transform("days", changes))))
    summed = changed.groupBy(*who, "day").agg(*[F.sum(name).alias(name) for name in WIDTHS])
    # One row per day, so the windows stay small.
    days = Window.partitionBy(*who).orderBy("day")
    counted = summed.select(
        *who, "day", F.lead("day").over(days).alias("until"), *[F.sum(name).over(days).alias(name) for name in WIDTHS]
    )
    each = F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day")
    daily = counted.where((F.col("monthly") > 0) & (F.col("until") > F.col("day"))).select(*who, *WIDTHS, each)
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400).alias("timestamp")
    return daily.where(_within("day", spans)).select(midnight, *who, *WIDTHS)
