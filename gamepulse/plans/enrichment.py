"""Enrichment stage: add players' countries to validated events.

A player's country comes from their profile as of the event's arrival,
looked up by the **payload** player id (``userId`` of a purchase, ``userA``
and ``userB`` of a match) among profiles keyed by **record key**. The two ids
differ when a payload is corrupt, so an event can pass validation on its
record key and still find no profile here.

* A purchase is kept when its buyer has a profile; otherwise it goes to a
  side output with its original fields.
* A match gets ``countryA`` and ``countryB`` (``""`` when the player has no
  profile) and is kept when either is non-empty; otherwise the original
  match goes to a side output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.asof import DEFAULT_HOT_KEY_ROWS
from gamepulse.operators.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from gamepulse.plans import quality as Q

BUYER = "buyer"
PLAYER_A = "player_a"
PLAYER_B = "player_b"

PURCHASE_FIELDS = ["seq", "key", "time", "purchaseValue", "userId", "productId"]
MATCH_FIELDS = [
    "seq",
    "key",
    "time",
    "userA",
    "userB",
    "userAPostmatchInfo",
    "userBPostmatchInfo",
    "winner",
    "gameTier",
    "duration",
]


def purchase_country_columns(df: DataFrame) -> DataFrame:
    """``country`` and ``matched`` from a ``buyer`` profile struct."""
    return df.withColumn("country", F.col(f"{BUYER}.country")).withColumn(
        "matched", F.col(BUYER).isNotNull()
    )


def match_country_columns(df: DataFrame) -> DataFrame:
    """``countryA``, ``countryB`` (``""`` on a miss) and ``kept``."""
    return (
        df.withColumn("countryA", F.coalesce(F.col(f"{PLAYER_A}.country"), F.lit("")))
        .withColumn("countryB", F.coalesce(F.col(f"{PLAYER_B}.country"), F.lit("")))
        .withColumn("kept", (F.col("countryA") != "") | (F.col("countryB") != ""))
    )


def judge_events(events: DataFrame) -> DataFrame:
    """Typed events with a profile column per role get ``reject_reason`` and the countries that enrichment adds."""
    return match_country_columns(purchase_country_columns(events.withColumn("reject_reason", Q.event_reject_reason())))


def init_outcome() -> Column:
    """``valid``, or why a cleaned init is rejected."""
    return F.coalesce(F.col("reject_reason"), F.lit("valid"))


def accepted_event() -> Column:
    """Whether enrichment keeps a validated purchase or match."""
    return F.when(F.col("event_type") == "purchase", F.col("matched")).otherwise(F.col("kept"))


def event_outcome(accepted: Column) -> Column:
    """``enriched``, ``unmatched`` or why an event is rejected; ``accepted`` tells whether enrichment keeps it."""
    return F.coalesce("reject_reason", F.when(accepted, F.lit("enriched")).otherwise(F.lit("unmatched")))


def judged_by_outcome(events: DataFrame) -> DataFrame:
    """Events stored with their ``outcome``, which now says what was judged of them.

    Where the outcome is the name of a folder, a filter for rejected, unmatched or
    enriched events then picks folders, and the others are not read.
    """
    enriched, unmatched = F.col("outcome") == "enriched", F.col("outcome") == "unmatched"
    rejected = F.when(~(enriched | unmatched), F.col("outcome"))
    return events.withColumns({"reject_reason": rejected, "matched": enriched, "kept": enriched}).drop("outcome")


#: What the judgement of an event reads of the profiles it looks up.
JUDGED_FIELDS = ["time", "country"]


def enrich_purchases_current(
    validated: DataFrame, current_profiles: DataFrame, *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Validated purchases with the buyer's **current** profile country.

    Uses today's profile table instead of the profile as of arrival, for
    replays that must use current countries. The profile table has one row
    per player: it is broadcast when its size allows, and otherwise joined
    by key, where the adaptive skew join splits a heavy buyer.
    """
    dim = current_profiles.select(F.col("key").alias("_buyer"), F.col("country").alias("_country"))
    joined = validated.join(
        broadcast_if_small(dim, max_broadcast_rows), F.col("userId") == F.col("_buyer"), "left"
    )
    return joined.withColumn("country", F.col("_country")).withColumn(
        "matched", F.col("_country").isNotNull()
    ).drop("_buyer", "_country")


@dataclass
class PipelineResult:
    """Quality and enrichment outputs computed in one lookup pass.

    ``events`` holds every purchase and match with ``reject_reason`` (from
    the record-key profile), ``country`` and ``matched`` for purchases, and
    ``countryA``, ``countryB`` and ``kept`` for matches. Enrichment columns
    are only meaningful for validated rows.
    """

    inits: DataFrame
    events: DataFrame

    @property
    def valid_inits(self) -> DataFrame:
        return Q.valid_inits(self.inits)

    def validated(self, event_type: str) -> DataFrame:
        return self.events.where(
            (F.col("event_type") == event_type) & F.col("reject_reason").isNull()
        )

    def enriched_purchases(self) -> DataFrame:
        return self.validated("purchase").where(F.col("matched"))

    def unmatched_purchases(self) -> DataFrame:
        return self.validated("purchase").where(~F.col("matched"))

    def enriched_matches(self) -> DataFrame:
        return self.validated("match").where(F.col("kept"))

    def unmatched_matches(self) -> DataFrame:
        return self.validated("match").where(~F.col("kept"))

    def enriched_events(self) -> DataFrame:
        """The purchases and matches that enrichment keeps, in one pass over the events."""
        return self.events.where(F.col("reject_reason").isNull() & accepted_event())

    def outcomes(self, *extra: str) -> DataFrame:
        """``(event_type, seq, key, outcome, *extra)`` for every event row."""
        inits = self.inits.select(
            F.lit("init").alias("event_type"),
            "seq",
            "key",
            init_outcome().alias("outcome"),
            *extra,
        )
        events = self.events.select(
            "event_type",
            "seq",
            "key",
            event_outcome(accepted_event()).alias("outcome"),
            *extra,
        )
        return inits.unionByName(events)


def run_pipeline(
    inits: DataFrame,
    purchases: DataFrame | None,
    matches: DataFrame | None,
    platform_feed: DataFrame,
    country_feed: DataFrame,
    *,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> PipelineResult:
    """Validation and enrichment of all events with a single as-of pass.

    ``purchases`` or ``matches`` may be ``None`` for a job that needs one
    event type only; the other type's enrichment columns are then null and
    no profile is looked up for it.
    """
    cleaned = Q.clean_inits(inits, platform_feed, country_feed)
    valid = Q.valid_inits(cleaned)
    roles = {"profile": "key"}
    if purchases is not None:
        roles[BUYER] = "userId"
    if matches is not None:
        roles.update({PLAYER_A: "userA", PLAYER_B: "userB"})
    events = Q.attach_profiles(
        Q.typed_events(purchases, matches), valid, roles, fields=JUDGED_FIELDS, hot_key_rows=hot_key_rows
    )
    profile_type = events.schema["profile"].dataType
    for role in (BUYER, PLAYER_A, PLAYER_B):
        if role not in roles:
            events = events.withColumn(role, F.lit(None).cast(profile_type))
    return PipelineResult(inits=cleaned, events=judge_events(events).drop("profile", BUYER, PLAYER_A, PLAYER_B))
