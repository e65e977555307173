"""Lookups that a running stream answers from its own keyed state.

Tables that change while events arrive travel in the same stream as the events. Every
change and every question goes to the state of its key, which answers with the value
that arrived last before the question. Spark keeps the state in the query's checkpoint,
so a restarted or retried batch sees exactly what earlier batches left.

State holds, per key, the last value of earlier batches and all values of the latest batch with
changes. An event that is read one batch later than a change that arrived after it still finds
the value it needs; so changes may run ahead of events, but not behind them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from gamepulse.functions.strings import capitalize_first
from gamepulse.plans.quality import MISSING_NAME, PROFILE_FIELDS, init_reject_reason
from gamepulse.session import setting

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Inits, each with a copy of the small lookup tables, are dealt into so many groups.
PARTS = 16
#: Rows that need no state are grouped by so many neighbouring ``seq`` values. A task holds all that a group
#: returns, so groups must not grow with the batch.
STATELESS_SEQS = 10_000

#: What a row of the lookup stream is: an event itself, a player's new profile, or a question.
EVENT, PROFILE = "event", "profile"
#: The players that each event type asks for, by role.
ROLES = {"purchase": {"key": "key", "buyer": "userId"}, "match": {"key": "key", "userA": "userA", "userB": "userB"}}

BODY_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
ANSWERS = (
    "event_type string, seq long, role string, player_id string, "
    "profile struct<seq long, time long, userId string, country string, platform string>, body string"
)
ANSWER = Row("event_type", "seq", "role", "player_id", "profile", "body")
NAMED = Row("init", "platform_name", "country_name")


def keyed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside use the state store that keyed state needs."""
    return setting(spark, STATE_STORE, ROCKSDB)


def _last_before(versions: list[tuple], seq: int) -> tuple | None:
    """Of versions in ascending ``seq`` (their first field), the last one below the given ``seq``."""
    place = bisect_left(versions, seq, key=lambda version: version[0])
    return versions[place - 1] if place else None


class ProfileState(StatefulProcessor):
    """Keeps each player's latest profiles and answers who the player was when an event arrived."""

    def init(self, handle) -> None:
        self.profiles = handle.getListState("profiles", "seq long, time long, userId string, country string, platform string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new, asked = {}, []
        for row in rows:
            if row.role == EVENT:
                yield ANSWER(row.event_type, row.seq, row.role, None, None, row.body)
            elif row.role == PROFILE:
                new[row.seq] = tuple(row.profile[field] for field in PROFILE_FIELDS)
            else:
                asked.append((row.event_type, row.seq, row.role))
        player = key[0]
        known = sorted(tuple(p) for p in self.profiles.get()) if player is not None else []
        if new:
            versions = sorted({p[0]: p for p in (*known, *new.values())}.values())
            self.profiles.put([*known[-1:], *(p for s, p in sorted(new.items()) if not known or s > known[-1][0])])
            known = versions
        for event_type, seq, role in asked:
            found = _last_before(known, seq) if seq is not None else None
            yield ANSWER(event_type, seq, role, player, found and dict(zip(PROFILE_FIELDS, found)), None)

    def close(self) -> None:
        pass


def _entry(role: str | Column, player: Column, profile: Column, body: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(role.alias("role"), player.alias("player"), profile.alias("profile"), body.alias("body"))


def asked_players(event_type: str) -> Column:
    """The players that an event names, each once, as structs of ``role`` (all of its roles, with spaces) and ``player``."""
    # Most events name the same player in several roles, who is then asked for once.
    roles = ROLES[event_type].items()
    named = lambda player: F.concat_ws(" ", *(F.when(F.col(c).eqNullSafe(player), F.lit(role)) for role, c in roles))
    players = F.array_distinct(F.array(*(F.col(c) for _, c in roles)))
    return F.transform(players, lambda player: F.struct(named(player).alias("role"), player.alias("player")))


def lookup_entries(events: DataFrame, event_type: str) -> DataFrame:
    """The rows that an event sends to the players' states: itself, its profile if it is a valid init, its questions.

    Cleaned inits carry ``reject_reason``.
    """
    no_profile = F.lit(None).cast("struct<seq long, time long, userId string, country string, platform string>")
    no_text = F.lit(None).cast("string")
    body = F.to_json(F.struct(*[F.col(c) for c in events.columns]), BODY_OPTIONS)
    entries = [_entry(EVENT, no_text, no_profile, body)]
    if event_type == "init":
        entries.append(_entry(PROFILE, F.col("key"), F.struct(*PROFILE_FIELDS), no_text))
        wanted = lambda e: (e["role"] == EVENT) | F.col("reject_reason").isNull() & F.col("key").isNotNull()
        sent = F.filter(F.array(*entries), wanted)
    else:
        asked = F.transform(asked_players(event_type), lambda a: _entry(a["role"], a["player"], no_profile, no_text))
        sent = F.concat(F.array(*entries), asked)
    return events.select(F.lit(event_type).alias("event_type"), "seq", F.explode(sent).alias("e")).select(
        "event_type", "seq", "e.*"
    )


def answer_profiles(entries: DataFrame) -> DataFrame:
    """Every event, and one answer per event and role: the player's profile as of the event's arrival, or null.

    ``entries`` is a stream of ``lookup_entries``. Micro-batches follow ``seq``; within one, the order and the
    number of files do not matter.
    """
    # Rows without a player need no state: they are spread, and no group holds them all.
    spread = F.when(F.col("player").isNull(), F.floor(F.col("seq") / STATELESS_SEQS)).otherwise(0)
    answers = (
        entries.withColumn("part", spread)
        .groupBy("player", "part")
        .transformWithState(ProfileState(), ANSWERS, outputMode="Append", timeMode="None")
    )
    one_role = F.explode(F.split("role", " ")).alias("role")
    return answers.select("event_type", "seq", one_role, "player_id", "profile", "body")


class NameState(StatefulProcessor):
    """Keeps a copy of the small lookup tables and names the ids of each init as they were when it arrived."""

    def init(self, handle) -> None:
        self.names = handle.getListState("names", "feed string, id string, seq long, name string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new, inits = defaultdict(dict), []
        for row in rows:
            if row.feed is None:
                inits.append(row.init)
            else:
                new[row.feed, row.id][row.seq] = row.name
        known = defaultdict(list)
        for feed, id_, seq, name in self.names.get():
            known[feed, id_].append((seq, name))
        if new:
            kept = []
            for entry in known.keys() | new.keys():
                old = sorted(known[entry], key=lambda version: version[0])
                added = sorted((s, n) for s, n in new[entry].items() if not old or s > old[-1][0]) if entry in new else []
                # Until the entry changes again, all of its latest versions may still be asked for.
                kept += [(*entry, *version) for version in (old[-1:] + added if added else old)]
                known[entry] = old + added
            self.names.put(kept)
        else:
            known = {entry: sorted(versions, key=lambda version: version[0]) for entry, versions in known.items()}
        for init in inits:
            found = (_last_before(known.get((feed, init[feed]), []), init["seq"]) for feed in ("platform", "country"))
            yield NAMED(init, *(version[1] if version else None for version in found))

    def close(self) -> None:
        pass


def name_inits(inits: DataFrame, platform_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """Cleaned inits, as ``clean_inits`` gives them, with the names that each id had when the init arrived.

    All three tables are streams. The feeds must be small enough for a task to hold.
    """
    init = F.struct(*[F.col(c) for c in inits.columns])
    kind = inits.select(init.alias("init")).schema["init"].dataType.simpleString()
    no_text = F.lit(None).cast("string")
    asks = inits.select(
        F.pmod(F.xxhash64("seq"), F.lit(PARTS)).alias("part"), no_text.alias("feed"), no_text.alias("id"),
        "seq", no_text.alias("name"), init.alias("init"),
    )
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    rows = asks
    for feed, table in (("platform", platform_feed), ("country", country_feed)):
        rows = rows.union(
            table.select(everywhere, F.lit(feed), "key", "seq", "value", F.lit(None).cast(kind))
        )
    named = rows.groupBy("part").transformWithState(
        NameState(), f"init {kind}, platform_name string, country_name string", outputMode="Append", timeMode="None"
    )
    return judge_names(named.select("init.*", "platform_name", "country_name"))


def judge_names(named: DataFrame) -> DataFrame:
    """Cleaned inits, from inits with ids and the names found for them (``platform_name``, ``country_name``)."""
    resolved = (
        named.withColumn("platform_id", F.col("platform"))
        .withColumn("country_id", F.col("country"))
        .withColumn("platform", F.coalesce("platform_name", F.lit(MISSING_NAME)))
        .withColumn("country", F.coalesce("country_name", F.lit(MISSING_NAME)))
        .withColumn("reject_reason", init_reject_reason())
        .drop("platform_name", "country_name")
    )
    capital = F.when(F.col("reject_reason").isNull(), capitalize_first("platform")).otherwise(F.col("platform"))
    return resolved.withColumn("platform", capital)
