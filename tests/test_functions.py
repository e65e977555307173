"""Column functions: capitalization and event-time arithmetic."""

import datetime as dt

from pyspark.sql import functions as F

from gamepulse.functions.strings import capitalize_first
from gamepulse.functions.time import day_start, event_date, event_timestamp, minute_start


def test_capitalize_first(spark):
    cases = [
        ("gameCube", "GameCube"),
        ("ps5", "Ps5"),
        ("PC", "PC"),
        ("", ""),
        (None, None),
        ("ßtation", "ßtation"),
        ("éclairBox", "ÉclairBox"),
        (" lead", " lead"),
        ("consoleNova", "ConsoleNova"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "v string")
    got = [r.c for r in df.select(capitalize_first("v").alias("c")).collect()]
    assert got == [b for _, b in cases]


def test_event_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(-1,), (0,), (59_999,), (60_000,), (86_400_000 - 1,)], "t bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(
            event_date("t").alias("d"),
            F.unix_millis(minute_start("t")).alias("m"),
            F.unix_millis(day_start("t")).alias("day"),
            F.unix_millis(event_timestamp("t")).alias("ts"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.d for r in rows] == [dt.date(1969, 12, 31)] + [dt.date(1970, 1, 1)] * 4
    assert [r.m for r in rows] == [-60_000, 0, 0, 60_000, 86_340_000]
    assert [r.day for r in rows] == [-86_400_000, 0, 0, 0, 0]
    assert [r.ts for r in rows] == [-1, 0, 59_999, 60_000, 86_399_999]
