"""Players' profiles in a running stream, remembered in the state of an aggregation.

Spark keeps one state row per player, with all of the player's inits so far. Each micro-batch
gives off its events as they came, and the histories of the players that they name. What a player
was when an event arrived is then found within the batch, by the same lookup as in batch jobs.
So the result does not depend on how the input is cut, and no row passes through Python.

State grows with the number of distinct inits, not with the events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from gamepulse.plans import quality as Q
from gamepulse.streaming.lookups import ROLES, judge_names

PROFILE = "struct<seq: bigint, time: bigint, country: string, platform: string>"
#: The columns of a profile.
FIELDS = ["seq", "time", "country", "platform"]


def events_with_histories(tables: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Every event, in a column named like its type, and a row for each player named, with all ``profiles`` so far.

    ``tables`` holds the streams ``init_events``, ``purchase_events`` and ``match_events``. Inits get the names that
    ``lookups``, stored tables named ``platform_feed`` and ``country_feed``, hold when the stream starts.

    The stream must run in update mode.
    """
    inits = Q.clean_inits(tables["init_events"], lookups["platform_feed"], lookups["country_feed"])
    # Spark lists the sources of a batch in this order, so inits are never behind the events.
    events = {"purchase": tables["purchase_events"], "match": tables["match_events"], "init": inits}

    rows = named = None
    for kind, table in events.items():
        row = table.select(F.struct(*[F.col(c) for c in table.columns]).alias(kind))
        rows = row if rows is None else rows.unionByName(row, allowMissingColumns=True)
        if kind == "init":
            told = Q.valid_inits(table).select(F.col("key").alias("player"), F.struct(*FIELDS).cast(PROFILE).alias("profile"))
        else:
            players = F.explode(F.array_distinct(F.array(*(F.col(c) for c in ROLES[kind].values())))).alias("player")
            told = table.select(players, F.lit(None).cast(PROFILE).alias("profile"))
        told = told.where(F.col("player").isNotNull())
        named = told if named is None else named.union(told)

    histories = named.groupBy("player").agg(F.collect_set("profile").alias("profiles"))
    return rows.unionByName(histories, allowMissingColumns=True)


def batch_events(batch: DataFrame, kind: str) -> DataFrame:
    """The rows of a micro-batch that are in struct column ``kind``."""
    return batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def name_as_of(inits: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned inits, with the names that their ids had when they arrived; ``names`` has ``feed, id, seq, name``."""
    later = F.lead("seq").over(Window.partitionBy("feed", "id").orderBy("seq"))
    spans = names.select("feed", F.col("id").alias("_id"), F.col("seq").alias("_from"), later.alias("_until"), F.col("name"))
    for feed in ("platform", "country"):
        own = spans.where(F.col("feed") == feed).select("_id", "_from", "_until", F.col("name").alias(f"{feed}_name"))
        then = (F.col("seq") > F.col("_from")) & (F.col("_until").isNull() | (F.col("seq") <= F.col("_until")))
        found = (F.col(feed) == F.col("_id")) & then
        inits = inits.join(broadcast_if_small(own, DEFAULT_BROADCAST_ROWS), found, "left").drop("_id", "_from", "_until")
    return judge_names(inits)


def batch_profiles(batch: DataFrame) -> DataFrame:
    """All valid profiles (``key`` and ``FIELDS``) of the players that a batch of ``events_with_histories`` names."""
    return batch.where(F.col("player").isNotNull()).select(F.col("player").alias("key"), F.inline("profiles"))
