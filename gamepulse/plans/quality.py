"""Quality stage: clean inits, keep player profiles, validate events.

* Inits get their platform and country ids replaced by names from the lookup
  snapshots (``Unknown`` for an id the lookup lacks). An init whose country,
  then platform, name is a reserved name (``Unknown`` or ``Error``) is
  rejected; valid inits get the first letter of their platform upper-cased.
* A player's profile at an event is the valid init with the same record key
  and the greatest ``seq`` below the event's: "latest" means last to arrive,
  not greatest event time, and an event never waits for a later init.
* A purchase or match is rejected with ``no_init`` when it has no profile
  and with ``not_after_init`` when its time is not strictly after the
  profile's time. Payload ids, values, products and players are not checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.strings import capitalize_first
from gamepulse.operators.asof import DEFAULT_HOT_KEY_ROWS, as_of_join
from gamepulse.operators.lookup import fit_in_rows, resolve_name
from gamepulse.sources.lookup import lookup_snapshot

# Lookup names that mark an init as unusable. Case-sensitive.
RESERVED_NAMES = ["Unknown", "Error"]
MISSING_NAME = "Unknown"

BAD_COUNTRY = "bad_country"
BAD_PLATFORM = "bad_platform"
NO_INIT = "no_init"
NOT_AFTER_INIT = "not_after_init"

PROFILE_FIELDS = ["seq", "time", "userId", "country", "platform"]


def resolve_platform(inits: DataFrame, platform_snapshot: DataFrame, *, small: bool | None = None) -> DataFrame:
    """Inits with ``platform_id`` (as stored) and ``platform`` (its name).

    ``small`` is the verdict of an earlier size check of the snapshot.
    """
    return resolve_name(
        inits.withColumn("platform_id", F.col("platform")),
        platform_snapshot,
        "platform_id",
        into="platform",
        missing=MISSING_NAME,
        small=small,
    )


def resolve_country(inits: DataFrame, country_snapshot: DataFrame, *, small: bool | None = None) -> DataFrame:
    """Inits with ``country_id`` (as stored) and ``country`` (its name).

    ``small`` is the verdict of an earlier size check of the snapshot.
    """
    return resolve_name(
        inits.withColumn("country_id", F.col("country")),
        country_snapshot,
        "country_id",
        into="country",
        missing=MISSING_NAME,
        small=small,
    )


def init_reject_reason(country: Column | str = "country", platform: Column | str = "platform") -> Column:
    """``bad_country``, else ``bad_platform``, else null; country is checked first."""
    c = F.col(country) if isinstance(country, str) else country
    p = F.col(platform) if isinstance(platform, str) else platform
    return (
        F.when(c.isin(*RESERVED_NAMES), F.lit(BAD_COUNTRY))
        .when(p.isin(*RESERVED_NAMES), F.lit(BAD_PLATFORM))
        .otherwise(F.lit(None).cast("string"))
    )


def resolve_inits(inits: DataFrame, platform_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """Inits with ids resolved to names and ``reject_reason``; not capitalized.

    Both snapshots are size-checked for broadcasting in one job.
    """
    platforms, countries = lookup_snapshot(platform_feed), lookup_snapshot(country_feed)
    platforms_small, countries_small = fit_in_rows([platforms, countries])
    named = resolve_country(
        resolve_platform(inits, platforms, small=platforms_small), countries, small=countries_small
    )
    return named.withColumn("reject_reason", init_reject_reason())


def clean_inits(inits: DataFrame, platform_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """Every init with names, ``reject_reason`` and, if valid, a capitalized platform.

    Rejected inits keep their resolved names unchanged.
    """
    resolved = resolve_inits(inits, platform_feed, country_feed)
    return resolved.withColumn(
        "platform",
        F.when(F.col("reject_reason").isNull(), capitalize_first("platform")).otherwise(
            F.col("platform")
        ),
    )


def valid_inits(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("reject_reason").isNull())


def latest_profiles(valid: DataFrame) -> DataFrame:
    """The valid init of greatest ``seq`` per non-null key.

    A hash aggregate with map-side partial aggregation: a player with very
    many inits is reduced in every map task before the shuffle.
    """
    latest = (
        valid.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct(*PROFILE_FIELDS), "seq").alias("p"))
    )
    return latest.select("key", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS])


def profile_history(valid: DataFrame, *, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Every distinct valid init of a key with the ``seq`` of the next one.

    Exact repeats share ``seq`` and appear once. The next init of a key is a
    forward as-of lookup (greatest ``-seq`` below the row's own ``-seq``), so
    a player with a very large history is sliced like any hot key.
    """
    distinct = (
        valid.where(F.col("key").isNotNull())
        .groupBy("key", "seq")
        .agg(F.max(F.struct("time", "country", "platform")).alias("p"))
        .select(
            "key",
            "seq",
            F.col("p.time").alias("time"),
            F.col("p.country").alias("country"),
            F.col("p.platform").alias("platform"),
            (-F.col("seq")).alias("_neg"),
        )
    )
    nexts = as_of_join(
        distinct,
        distinct.select("key", "_neg", "seq"),
        event_key="key",
        values=["seq"],
        into="_next",
        order="_neg",
        hot_key_rows=hot_key_rows,
    )
    return nexts.select(
        "key", "seq", "time", "country", "platform", F.col("_next.seq").alias("replaced_by_seq")
    )


def attach_profiles(
    events: DataFrame,
    valid: DataFrame,
    roles: dict[str, str],
    *,
    fields: list[str] = PROFILE_FIELDS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Events with one as-of profile struct per role (column name -> id column).

    The structs hold the profile's ``fields``; each one that a job does without
    makes the tables that are shuffled smaller. Each role looks up its id column (record key, payload buyer, player A or
    B) among the valid inits, keyed by record key, as of the event's ``seq``.
    The answer depends only on the id and the ``seq``, not on the role, so
    all roles are resolved in one pass over narrow probes: the distinct
    ``(id, seq)`` pairs (the record key and the payload id of an event are
    usually the same player, which then costs one probe) go through one
    sliced as-of join. The profiles found are gathered into one small
    ``id -> profile`` map per ``seq``, joined back to the events on ``seq``,
    and each role reads its id from the map. Exact repeats share ``seq`` and
    collapse in the probes; a very large group of them is split by the
    adaptive skew join on the way back.
    """
    ids = F.array_distinct(F.array(*dict.fromkeys(roles.values())))
    probes = events.select(F.explode(ids).alias("_id"), "seq")
    resolved = as_of_join(
        probes.where(F.col("_id").isNotNull() & F.col("seq").isNotNull()),
        valid,
        event_key="_id",
        values=fields,
        into="_p",
        hot_key_rows=hot_key_rows,
        distinct_events=True,
    )
    per_seq = (
        resolved.where(F.col("_p").isNotNull())
        .groupBy("seq")
        .agg(F.map_from_entries(F.collect_list(F.struct("_id", "_p"))).alias("_profiles"))
    )
    joined = events.join(per_seq, "seq", "left")
    for role, id_col in roles.items():
        joined = joined.withColumn(role, F.col("_profiles")[F.col(id_col)])
    return joined.drop("_profiles")


def with_profile(
    events: DataFrame,
    valid: DataFrame,
    *,
    event_key: str = "key",
    into: str = "profile",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Events with the as-of profile of ``event_key`` as struct ``into``.

    A single lookup takes the events through the as-of join themselves: one shuffle.
    """
    return as_of_join(
        events, valid, event_key=event_key, values=PROFILE_FIELDS, into=into, hot_key_rows=hot_key_rows
    )


def event_reject_reason(profile: str = "profile", time: str = "time") -> Column:
    """``no_init``, ``not_after_init`` (equal times too) or null when valid."""
    p = F.col(profile)
    return (
        F.when(p.isNull(), F.lit(NO_INIT))
        .when(F.coalesce(F.col(time) > p.getField("time"), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(NOT_AFTER_INIT))
    )


def validate_events(events: DataFrame, valid: DataFrame, *, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Events with ``profile`` (record-key as-of profile) and ``reject_reason``."""
    joined = with_profile(events, valid, hot_key_rows=hot_key_rows)
    return joined.withColumn("reject_reason", event_reject_reason())


def typed_events(purchases: DataFrame | None, matches: DataFrame | None) -> DataFrame:
    """Purchases and matches in one table with ``event_type``, for one pass.

    Columns of the other type are null; the validation shuffle then sorts
    both event types and the inits together once. Either input may be left
    out (``None``) when a job needs only one event type.
    """
    parts = [
        df.withColumn("event_type", F.lit(name))
        for name, df in (("purchase", purchases), ("match", matches))
        if df is not None
    ]
    if not parts:
        raise ValueError("typed_events needs purchases, matches or both")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


@dataclass
class QualityResult:
    """Outputs of the quality stage, each a lazily evaluated DataFrame."""

    inits: DataFrame  # every init with names and reject_reason
    events: DataFrame  # every purchase and match with profile and reject_reason

    @property
    def valid_inits(self) -> DataFrame:
        return valid_inits(self.inits)

    @property
    def rejected_inits(self) -> DataFrame:
        return self.inits.where(F.col("reject_reason").isNotNull())

    def validated(self, event_type: str) -> DataFrame:
        return self.events.where(
            (F.col("event_type") == event_type) & F.col("reject_reason").isNull()
        )

    def rejected(self, event_type: str) -> DataFrame:
        return self.events.where(
            (F.col("event_type") == event_type) & F.col("reject_reason").isNotNull()
        )

    def verdicts(self) -> DataFrame:
        """``(event_type, seq, key, reject_reason)`` for every event row."""
        inits = self.inits.select(
            F.lit("init").alias("event_type"), "seq", "key", "reject_reason"
        )
        events = self.events.select("event_type", "seq", "key", "reject_reason")
        return inits.unionByName(events)


def quality_stage(
    inits: DataFrame,
    purchases: DataFrame,
    matches: DataFrame,
    platform_feed: DataFrame,
    country_feed: DataFrame,
    *,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> QualityResult:
    cleaned = clean_inits(inits, platform_feed, country_feed)
    events = validate_events(
        typed_events(purchases, matches), valid_inits(cleaned), hot_key_rows=hot_key_rows
    )
    return QualityResult(inits=cleaned, events=events)
