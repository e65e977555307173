"""A second chance for events that the validation stream rejected or set aside.

Lookup names and profiles may arrive after the events that need them. Sent again later, an
event is judged by the same rules with all of them in place: its player's profile is the
latest earlier one among the inits that are now valid, or else the one that the stream ended with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.plans import enrichment as E
from gamepulse.plans import quality as Q
from gamepulse.session import job_folder
from gamepulse.sinks.store import publish_once, stage
from gamepulse.streaming.validation import (
    ACCEPTED,
    CLEANED_INITS,
    EVENT_FIELDS,
    NAMED,
    enriched_only,
    publish_outcomes,
    published,
)

#: Recovered events join the stream's outputs as this batch.
RESENT_BATCH = -1
#: The order value of the profiles that the stream ended with: before every event.
EARLIEST = -(2**63)

ROLES = {"profile": "key", E.BUYER: "userId", E.PLAYER_A: "userA", E.PLAYER_B: "userB"}


def judge_again(
    inits: DataFrame, events: DataFrame, valid_before: DataFrame, platform_feed: DataFrame, country_feed: DataFrame
) -> E.PipelineResult:
    """The outcomes of resent inits (with ids, not names) and typed events.

    Names and profiles are looked up by several steps, so they are worked out once and stored.
    """
    staging = job_folder(events.sparkSession, "reingestion-staging")
    cleaned = stage(Q.clean_inits(inits, platform_feed, country_feed), f"{staging}/inits")
    last = Q.latest_profiles(valid_before).withColumn("seq", F.lit(EARLIEST))
    fields = ["key", "seq", *E.JUDGED_FIELDS]
    profiles = stage(Q.valid_inits(cleaned).select(*fields).unionByName(last.select(*fields)), f"{staging}/profiles")
    judged = E.judge_events(Q.attach_profiles(events, profiles, ROLES, fields=E.JUDGED_FIELDS)).drop(*ROLES)
    judged = judged.withColumn("outcome", E.event_outcome(E.accepted_event()))
    return E.PipelineResult(cleaned, E.judged_by_outcome(stage(judged, f"{staging}/events", ["event_type", "outcome"])))


def send_again(spark: SparkSession, out: str, platform_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """Judge the side outputs of a validation stream below ``out`` again; one row per resent event.

    Recovered events are added to the stream's validated and enriched outputs, the others are
    written below ``out/resent``. Repeated runs add nothing.
    """
    stored = lambda kind: published(spark, out, kind).where(F.col("batch") != RESENT_BATCH).drop("batch")
    first, rejected = F.col("outcome").alias("first_outcome"), lambda kind: stored(kind).where(F.col("outcome") != ACCEPTED[kind])
    inits = rejected("init").select(
        *[c for c in CLEANED_INITS.names if c not in ("country", "platform", "country_id", "platform_id", "reject_reason")],
        F.col("country_id").alias("country"),
        F.col("platform_id").alias("platform"),
        first,
    )
    events = Q.typed_events(*(rejected(kind).select(*EVENT_FIELDS[f"{kind}_events"], first) for kind in NAMED))

    valid_before = stored("init").where(F.col("outcome") == ACCEPTED["init"])
    result = judge_again(inits, events, valid_before, platform_feed, country_feed)
    for kind, accepted in ACCEPTED.items():
        if kind == "init":
            rows = result.inits.withColumn("outcome", E.init_outcome())
        else:
            kept = F.col("matched" if kind == "purchase" else "kept")
            rows = result.events.where(F.col("event_type") == kind).withColumn("outcome", E.event_outcome(kept))
            rows = rows.withColumns(enriched_only(kind))
        publish_outcomes(rows.where(F.col("outcome") == accepted), kind, f"{out}/{kind}/batch={RESENT_BATCH}")
        publish_outcomes(rows.where(F.col("outcome") != accepted), kind, f"{out}/resent/{kind}")
    publish_once(result.outcomes(), f"{out}/resent/outcomes")
    return result.outcomes("first_outcome").select("event_type", "seq", "key", "first_outcome", "outcome")
