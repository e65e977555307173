"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "init_events",
    "purchase_events",
    "match_events",
    "platform_feed",
    "country_feed",
    "wire_messages",
    "contract_inbox",
]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):  # a struct of DuckDB; Spark's is a tuple
        return ("l", tuple(_norm(x) for x in v.values()))
    return ("v", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, ref_rows, context: str = "") -> None:
    got, want = normalized(spark_rows), normalized(ref_rows)
    assert len(got) == len(want), f"{context}: {len(got)} rows, reference has {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{context}: {len(diffs)} rows differ, first: {diffs[:3]}"
