"""Batch jobs over the stored tables, one function per named job.

Every job takes a session and the folder holding the tables
(``init_events``, ``purchase_events``, ``match_events``, ``platform_feed``,
``country_feed``, ``wire_messages``, ``contract_inbox``) and returns a
DataFrame. Jobs that publish outputs write them under a fresh folder below
``spark.checkpoint.dir`` (or ``out`` when given) and return what they wrote,
read back, so the result is exactly the published content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.strings import capitalize_first
from gamepulse.functions.time import day_start, event_date, event_timestamp, utc_date
from gamepulse.operators.asof import DEFAULT_HOT_KEY_ROWS
from gamepulse.operators.chain import joined_rule_chain, transform_chain
from gamepulse.operators.lookup import lookup_join
from gamepulse.operators.minute import minute_aggregate
from gamepulse.operators.split import mark_by_rule
from gamepulse.plans import contracts as C
from gamepulse.plans import decode as D
from gamepulse.plans import enrichment as E
from gamepulse.plans import quality as Q
from gamepulse.plans import reports as R
from gamepulse.session import job_folder
from gamepulse.sinks.store import REPLACE_ALL, drop_rows_before, read_store, replace_output, stage, write_by_day, write_topic
from gamepulse.sources.lookup import lookup_snapshot, lookup_tables
from gamepulse.sources.messages import read_bounded_topic
from gamepulse.sources.tables import read_match_events_typed, read_table

UTC = dt.timezone.utc
DEFAULT_LOOKUP_AS_OF = dt.datetime(2026, 3, 15, tzinfo=UTC)
DEFAULT_RETENTION_AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)
RETENTION = dt.timedelta(days=30)

PROFILE_OUT = ["profile_seq", "profile_time", "profile_country", "profile_platform"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "platform_feed"), _t(spark, root, "country_feed")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    pf, cf = _feeds(spark, root)
    return Q.clean_inits(_t(spark, root, "init_events"), pf, cf)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return Q.valid_inits(_cleaned(spark, root))


EVENT_TYPES = ("purchase", "match")


def _pipeline(
    spark: SparkSession,
    root: str,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    types: tuple[str, ...] = EVENT_TYPES,
) -> E.PipelineResult:
    """Validation and enrichment of the event ``types`` a job reports on."""
    pf, cf = _feeds(spark, root)
    return E.run_pipeline(
        _t(spark, root, "init_events"),
        _t(spark, root, "purchase_events") if "purchase" in types else None,
        _t(spark, root, "match_events") if "match" in types else None,
        pf,
        cf,
        hot_key_rows=hot_key_rows,
    )


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else job_folder(spark, name)


# ---------------------------------------------------------------- lookups


def source_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """Current platform and country lookups: ``(feed, key, value)``."""
    pf, cf = _feeds(spark, root)
    return lookup_tables(pf, cf)


def lookup_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_LOOKUP_AS_OF) -> DataFrame:
    """The lookups as they stood at instant ``at``."""
    pf, cf = _feeds(spark, root)
    return lookup_tables(pf, cf, as_of=at)


def lookup_publish_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the current lookups as keyed records on two topics."""
    folder = _out(spark, out, "lookups")
    snap = source_lookup_table(spark, root)
    topics = {"platform": "platforms", "country": "countries"}
    for feed, topic in topics.items():
        write_topic(snap.where(F.col("feed") == feed).select("key", "value"), folder, topic, "overwrite")
    return (
        spark.read.parquet(f"{folder}/platforms")
        .select(F.lit("platforms").alias("topic"), "key", "value")
        .unionByName(
            spark.read.parquet(f"{folder}/countries").select(
                F.lit("countries").alias("topic"), "key", "value"
            )
        )
    )


def capitalize_platform(spark: SparkSession, root: str) -> DataFrame:
    pf, _ = _feeds(spark, root)
    return pf.where(F.col("value").isNotNull()).select(
        "seq", "value", capitalize_first("value").alias("capitalized")
    )


def lookup_join_platform_names(spark: SparkSession, root: str) -> DataFrame:
    """Each init with its platform's current name looked up, row count kept."""
    pf, _ = _feeds(spark, root)
    inits = _t(spark, root, "init_events")

    def combine(df: DataFrame) -> DataFrame:
        return df.withColumn("platform_name", F.col("lookup_value")).drop("lookup_value")

    joined = lookup_join(inits, lookup_snapshot(pf), F.col("platform"), combiner=combine)
    return joined.select("seq", "key", "platform", "platform_name")


# ---------------------------------------------------------------- quality


def resolve_platform(spark: SparkSession, root: str) -> DataFrame:
    pf, _ = _feeds(spark, root)
    return Q.resolve_platform(_t(spark, root, "init_events"), lookup_snapshot(pf)).select(
        "seq", "platform_id", "platform"
    )


def resolve_country(spark: SparkSession, root: str) -> DataFrame:
    _, cf = _feeds(spark, root)
    return Q.resolve_country(_t(spark, root, "init_events"), lookup_snapshot(cf)).select(
        "seq", "country_id", "country"
    )


def validate_init(spark: SparkSession, root: str) -> DataFrame:
    pf, cf = _feeds(spark, root)
    return Q.resolve_inits(_t(spark, root, "init_events"), pf, cf).select(
        "seq", "key", "reject_reason"
    )


CLEAN_INIT_COLUMNS = ["seq", "key", "eventType", "time", "userId", "country", "platform", "reject_reason"]


def clean_init(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write valid and rejected inits to their own outputs; return both."""
    folder = _out(spark, out, "clean_init")
    cleaned = _cleaned(spark, root).select(*CLEAN_INIT_COLUMNS)
    replace_output(cleaned.where(F.col("reject_reason").isNull()), f"{folder}/valid")
    replace_output(cleaned.where(F.col("reject_reason").isNotNull()), f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/valid").unionByName(spark.read.parquet(f"{folder}/rejected"))


def latest_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_profiles(_valid(spark, root))


def profile_history(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    return Q.profile_history(_valid(spark, root), hot_key_rows=hot_key_rows)


def _with_profile(spark: SparkSession, root: str, table: str, hot_key_rows: int) -> DataFrame:
    events = _t(spark, root, table).select("seq", "key")
    joined = Q.with_profile(events, _valid(spark, root), hot_key_rows=hot_key_rows)
    return joined.select(
        "seq",
        "key",
        F.col("profile.seq").alias("profile_seq"),
        F.col("profile.time").alias("profile_time"),
        F.col("profile.country").alias("profile_country"),
        F.col("profile.platform").alias("profile_platform"),
    )


def match_with_profile(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    return _with_profile(spark, root, "match_events", hot_key_rows)


def purchase_with_profile(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    return _with_profile(spark, root, "purchase_events", hot_key_rows)


def _validated_events(spark: SparkSession, root: str, hot_key_rows: int) -> DataFrame:
    events = Q.typed_events(
        _t(spark, root, "purchase_events").select("seq", "key", "time"),
        _t(spark, root, "match_events").select("seq", "key", "time"),
    )
    return Q.validate_events(events, _valid(spark, root), hot_key_rows=hot_key_rows)


def validate_event_time(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    return _validated_events(spark, root, hot_key_rows).select(
        "event_type", "seq", F.col("profile.seq").alias("profile_seq"), "reject_reason"
    )


def route_rejected_events(
    spark: SparkSession, root: str, out: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Main and side outputs per event type; keys are never replaced."""
    folder = _out(spark, out, "routed")
    rows = _validated_events(spark, root, hot_key_rows).select(
        "event_type",
        "seq",
        "key",
        F.when(F.col("reject_reason").isNull(), F.lit("main")).otherwise(F.lit("side")).alias("output"),
        "reject_reason",
    )
    rows = stage(rows, job_folder(spark, "routed-staging"))
    for event_type in ("purchase", "match"):
        for output in ("main", "side"):
            replace_output(
                rows.where((F.col("event_type") == event_type) & (F.col("output") == output)),
                f"{folder}/{event_type}_{output}",
            )
    return spark.read.parquet(*[f"{folder}/{t}_{o}" for t in ("purchase", "match") for o in ("main", "side")])


#: What a stored event row has beside the fields of its type.
ARRIVAL_FIELDS = ["eventType", "arrived_at"]


def write_validated(inits: DataFrame, events: DataFrame, folder: str) -> None:
    """Valid and rejected rows of each event type, each to its own output; rejected ones with their reason."""
    passed = F.col("reject_reason").isNull()
    replace_output(inits.where(passed), f"{folder}/init_validated")
    replace_output(inits.where(~passed), f"{folder}/init_side_output")
    for event_type, fields in (("purchase", E.PURCHASE_FIELDS), ("match", E.MATCH_FIELDS)):
        typed = events.where(F.col("event_type") == event_type).select(*fields, *ARRIVAL_FIELDS, "reject_reason")
        replace_output(typed.where(passed).drop("reject_reason"), f"{folder}/{event_type}_validated")
        replace_output(typed.where(~passed), f"{folder}/{event_type}_side_output")


def write_unmatched(p: E.PipelineResult, folder: str) -> None:
    """Purchases and matches without a known player, each type with its original fields to its side output."""
    purchases = p.unmatched_purchases().select(*E.PURCHASE_FIELDS, *ARRIVAL_FIELDS)
    replace_output(purchases, f"{folder}/in_app_purchase_enriched_side_output")
    replace_output(p.unmatched_matches().select(*E.MATCH_FIELDS, *ARRIVAL_FIELDS), f"{folder}/match_enriched_side_output")


def init_messages(valid: DataFrame) -> DataFrame:
    """Valid inits as keyed JSON messages with country and platform names."""
    payload = F.struct("eventType", "time", "userId", "country", "platform")
    return valid.select(
        F.col("key").cast("binary").alias("key"), F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value")
    )


def quality_job(spark: SparkSession, root: str, out: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Validate all events and write the validated streams and side outputs.

    Outputs: valid inits (names, capitalized platform), rejected inits with
    reason, validated and rejected purchases and matches, and the valid inits
    as JSON messages on ``init_enriched`` for the daily report.
    """
    folder = _out(spark, out, "quality")
    pf, cf = _feeds(spark, root)
    result = Q.quality_stage(
        _t(spark, root, "init_events"),
        _t(spark, root, "purchase_events"),
        _t(spark, root, "match_events"),
        pf,
        cf,
        hot_key_rows=hot_key_rows,
    )
    staging = job_folder(spark, "quality-staging")
    inits = stage(result.inits.select(*CLEAN_INIT_COLUMNS), f"{staging}/inits")
    events = stage(result.events.drop("profile"), f"{staging}/events")
    write_validated(inits, events, folder)
    messages = init_messages(inits.where(F.col("reject_reason").isNull()))
    replace_output(messages, f"{folder}/topics/{schemas.TOPIC_INIT}")
    return inits.select(F.lit("init").alias("event_type"), "seq", "key", "reject_reason").unionByName(
        events.select("event_type", "seq", "key", "reject_reason")
    )


# ---------------------------------------------------------------- enrichment


def enrich_purchase(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    p = _pipeline(spark, root, hot_key_rows, ("purchase",))
    return p.validated("purchase").select(*E.PURCHASE_FIELDS, "country", "matched")


def enrich_match(spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    p = _pipeline(spark, root, hot_key_rows, ("match",))
    return p.validated("match").select("seq", "key", "userA", "userB", "countryA", "countryB", "kept")


def enriched_matches(spark: SparkSession, root: str) -> DataFrame:
    """The players and winner of every match that enrichment keeps."""
    return _pipeline(spark, root, types=("match",)).validated("match").where("kept").select("userA", "userB", "winner")


def route_unmatched_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _out(spark, out, "unmatched_purchases")
    rows = _pipeline(spark, root, types=("purchase",)).unmatched_purchases().select(*E.PURCHASE_FIELDS)
    replace_output(rows, f"{folder}/in_app_purchase_enriched_side_output")
    return spark.read.parquet(f"{folder}/in_app_purchase_enriched_side_output")


def route_unmatched_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _out(spark, out, "unmatched_matches")
    rows = _pipeline(spark, root, types=("match",)).unmatched_matches().select(
        "seq", "key", "time", "userA", "userB", "winner", "gameTier", "duration"
    )
    replace_output(rows, f"{folder}/match_enriched_side_output")
    return spark.read.parquet(f"{folder}/match_enriched_side_output")


def enrich_purchase_current(spark: SparkSession, root: str) -> DataFrame:
    """Validated purchases with the country of their buyer's profile of today."""
    valid = _valid(spark, root)
    purchases = _t(spark, root, "purchase_events").select("seq", "key", "time", "userId")
    validated = Q.validate_events(purchases, valid).where(F.col("reject_reason").isNull()).select("seq", "userId")
    current = Q.latest_profiles(valid)
    return E.enrich_purchases_current(validated, current).select("seq", "userId", "country", "matched")


def purchase_messages(p: E.PipelineResult) -> DataFrame:
    """Kept purchases as keyed JSON messages with the buyer's country."""
    return p.enriched_purchases().select(
        F.col("key").cast("binary").alias("key"),
        F.to_json(
            F.struct(F.lit("in_app_purchase").alias("eventType"), *[c for c in E.PURCHASE_FIELDS if c not in ("seq", "key")], "country"),
            {"ignoreNullFields": "false"},
        )
        .cast("binary")
        .alias("value"),
    )


def match_messages(p: E.PipelineResult) -> DataFrame:
    """Kept matches as keyed JSON messages with both players' countries."""
    return p.enriched_matches().select(
        F.col("key").cast("binary").alias("key"),
        F.to_json(
            F.struct(F.lit("match").alias("eventType"), *[c for c in E.MATCH_FIELDS if c not in ("seq", "key")], "countryA", "countryB"),
            {"ignoreNullFields": "false"},
        )
        .cast("binary")
        .alias("value"),
    )


def enriched_messages(p: E.PipelineResult) -> dict[str, DataFrame]:
    """The messages of both event types by topic."""
    return {schemas.TOPIC_PURCHASE: purchase_messages(p), schemas.TOPIC_MATCH: match_messages(p)}


def enrichment_job(spark: SparkSession, root: str, out: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Enrich validated events; write JSON messages and the two side outputs."""
    folder = _out(spark, out, "enrichment")
    p = _pipeline(spark, root, hot_key_rows)
    p = E.PipelineResult(inits=p.inits, events=stage(p.events, job_folder(spark, "enrichment-staging")))
    for topic, messages in enriched_messages(p).items():
        replace_output(messages, f"{folder}/topics/{topic}")
    write_unmatched(p, folder)
    validated = p.events.where(F.col("reject_reason").isNull())
    is_p = F.col("event_type") == "purchase"
    return validated.select(
        "event_type",
        "seq",
        F.when(is_p, F.col("country")).alias("country"),
        F.when(~is_p, F.col("countryA")).alias("countryA"),
        F.when(~is_p, F.col("countryB")).alias("countryB"),
        F.when(is_p, F.col("matched")).otherwise(F.col("kept")).alias("kept"),
    )


MESSAGE_FIELDS = list(dict.fromkeys(f.name for payload in schemas.TOPIC_PAYLOADS.values() for f in payload.fields))


def report_topics_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish what the report jobs read: clean inits, enriched purchases and enriched matches, a topic each.

    Returns the published messages with every field of the three payloads, null where a topic has none.
    """
    folder = _out(spark, out, "report-topics")
    # Each topic is written straight from its own event type: no table of all events is stored between.
    topics = {
        schemas.TOPIC_INIT: init_messages(_valid(spark, root)),
        schemas.TOPIC_PURCHASE: purchase_messages(_pipeline(spark, root, types=("purchase",))),
        schemas.TOPIC_MATCH: match_messages(_pipeline(spark, root, types=("match",))),
    }
    found = None
    for topic, messages in topics.items():
        replace_output(messages, f"{folder}/{topic}")
        payload = F.from_json(F.col("value").cast("string"), schemas.TOPIC_PAYLOADS[topic])
        published = spark.read.parquet(f"{folder}/{topic}").select(
            F.lit(topic).alias("topic"), F.col("key").cast("string").alias("key"), payload.alias("fields")
        )
        rows = published.select("topic", "key", "fields.*")
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found.select("topic", "key", *MESSAGE_FIELDS)


def event_outcomes(spark: SparkSession, root: str, out: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """One outcome per event row; each outcome's rows go to their own output."""
    folder = _out(spark, out, "outcomes")
    outcomes = _pipeline(spark, root, hot_key_rows).outcomes()
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return spark.read.parquet(folder).select("event_type", "seq", "key", "outcome")


def identity_mismatches(spark: SparkSession, root: str) -> DataFrame:
    p = _pipeline(spark, root)
    events = p.events.where(F.col("reject_reason").isNull() & F.col("key").isNotNull())
    is_p = F.col("event_type") == "purchase"
    payload = F.when(is_p, F.col("userId")).otherwise(F.col("userA"))
    accepted = F.when(is_p, F.col("matched")).otherwise(F.col("kept"))
    return events.select(
        "event_type",
        "seq",
        "key",
        payload.alias("payload_id"),
        F.when(accepted, F.lit("enriched")).otherwise(F.lit("unmatched")).alias("outcome"),
    ).where(~F.col("payload_id").eqNullSafe(F.col("key")))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected and set-aside events per arrival day, type and reason."""
    p = _pipeline(spark, root)
    dated = (
        p.outcomes("arrived_at")
        .groupBy(utc_date("arrived_at").alias("day"), "event_type", "outcome")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    totals = dated.groupBy("day", "event_type").agg(F.sum("_n").alias("_all"))
    bad = (
        dated.where(~F.col("outcome").isin("valid", "enriched"))
        .groupBy("day", "event_type", "outcome")
        .agg(F.sum("_n").alias("events"))
    )
    return bad.join(totals, ["day", "event_type"]).select(
        "day", "event_type", "outcome", "events", (F.col("events") / F.col("_all")).alias("share")
    )


# ---------------------------------------------------------------- reports


def _enriched_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _pipeline(spark, root, types=("purchase",)).enriched_purchases()


def _enriched_matches(spark: SparkSession, root: str) -> DataFrame:
    return _pipeline(spark, root, types=("match",)).enriched_matches()


def daily_users(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_users(_valid(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_daily_users(_valid(spark, root))


def minute_purchases(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_purchases(_enriched_purchases(spark, root))


def minute_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_buyer_counts(_enriched_purchases(spark, root))


def minute_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_revenue_by_country(_enriched_purchases(spark, root))


def minute_match_users(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_match_users(_enriched_matches(spark, root))


def minute_player_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_player_counts(_enriched_matches(spark, root))


def approx_minute_players(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_minute_players(_enriched_matches(spark, root))


def minute_matches_by_country(spark: SparkSession, root: str) -> DataFrame:
    return R.minute_matches_by_country(_enriched_matches(spark, root))


def timeseries_document(spark: SparkSession, root: str) -> DataFrame:
    report = minute_revenue_by_country(spark, root)
    return R.timeseries_document(report, R.DOCUMENT_FIELDS["minute_revenue_by_country"])


#: What the minute reports read of the judged events.
REPORTED_FIELDS = ["event_type", "time", "purchaseValue", "userId", "userA", "userB", "country", "countryA", "reject_reason", "matched", "kept"]


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = _pipeline(spark, root)
    events = stage(p.events.select(*REPORTED_FIELDS), job_folder(spark, "reconciliation-staging"))
    p = E.PipelineResult(inits=p.inits, events=events)
    purchases, matches = p.enriched_purchases(), p.enriched_matches()
    return R.report_reconciliation(
        R.minute_purchases(purchases),
        R.minute_revenue_by_country(purchases),
        matches,
        R.minute_matches_by_country(matches),
    )


def minute_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and purchases per minute and product, through the generic aggregate."""
    purchases = _t(spark, root, "purchase_events")
    return minute_aggregate(
        purchases,
        keys=["productId"],
        measures=[F.sum("purchaseValue").alias("revenue"), F.count(F.lit(1)).alias("purchases")],
        select=lambda df: df.select("timestamp", "productId", "revenue", "purchases"),
    )


# ---------------------------------------------------------------- messages


def event_time(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "purchase_events")
    return p.select(
        "seq", "time", event_timestamp("time").alias("timestamp"), event_date("time").alias("date")
    )


MATCH_JSON_FIELDS = [
    "eventType",
    "time",
    "userA",
    "userB",
    "userAPostmatchInfo",
    "userBPostmatchInfo",
    "winner",
    "gameTier",
    "duration",
]


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Match records as JSON text, null fields written explicitly."""
    m = _t(spark, root, "match_events")
    return m.select(
        "seq", F.to_json(F.struct(*MATCH_JSON_FIELDS), {"ignoreNullFields": "false"}).alias("json")
    )


PURCHASE_JSON_FIELDS = ["eventType", "time", "purchaseValue", "userId", "productId"]


def sink_topic(spark: SparkSession, root: str, out: str | None = None, topic: str = "in_app_purchase_validated") -> DataFrame:
    """Validated purchases as keyed JSON messages appended to a topic."""
    folder = _out(spark, out, "topics")
    pf, cf = _feeds(spark, root)
    purchases = _t(spark, root, "purchase_events")
    validated = Q.validate_events(
        purchases, Q.valid_inits(Q.clean_inits(_t(spark, root, "init_events"), pf, cf))
    ).where(F.col("reject_reason").isNull())
    messages = validated.select(
        "seq",
        F.col("key").cast("binary").alias("key"),
        F.to_json(F.struct(*PURCHASE_JSON_FIELDS), {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )
    write_topic(messages, folder, topic)
    return spark.read.parquet(f"{folder}/{topic}").select("seq", "key", "value")


def source_bounded(spark: SparkSession, root: str, topic: str = schemas.TOPIC_INIT, starting=None, ending=None) -> DataFrame:
    return read_bounded_topic(spark, root, topic, starting, ending)


def source_typed_events(spark: SparkSession, root: str) -> DataFrame:
    return read_match_events_typed(spark, root)


def _decode(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return D.decode_messages(_t(spark, root, "wire_messages"), topic)


def decode_init(spark: SparkSession, root: str) -> DataFrame:
    return _decode(spark, root, schemas.TOPIC_INIT)


def decode_purchase(spark: SparkSession, root: str) -> DataFrame:
    return _decode(spark, root, schemas.TOPIC_PURCHASE)


def decode_match(spark: SparkSession, root: str) -> DataFrame:
    return _decode(spark, root, schemas.TOPIC_MATCH)


def wire_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _out(spark, out, "quarantine")
    replace_output(D.quarantine(_t(spark, root, "wire_messages")), folder)
    return spark.read.parquet(folder)


def daily_report_from_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, quarantine)`` of the daily users report from init messages.

    Groups by UTC day of ``time`` (null time is its own group), country and
    platform, nulls forming their own groups; counts distinct non-null
    ``userId``. Repeated messages change nothing.
    """
    decoded = D.decode_messages(messages, schemas.TOPIC_INIT, keep_reason=True)
    good = D.well_formed(decoded)
    bad = decoded.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", "_id", "_reason", "_corrupt_record"
    )
    per_user = good.select(day_start("time").alias("timestamp"), "country", "platform", "userId").distinct()
    report = per_user.groupBy("timestamp", "country", "platform").agg(
        F.count("userId").alias("numberOfUsers")
    )
    return report, bad


def daily_users_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily users from init messages, written by day; reruns change nothing.

    Writes the quarantine of malformed messages and replaces the report's
    days in the store.
    """
    folder = _out(spark, out, "daily_users_job")
    messages = read_bounded_topic(spark, root, schemas.TOPIC_INIT)
    report, bad = daily_report_from_messages(messages)
    replace_output(bad, f"{folder}/quarantine")
    write_by_day(report, f"{folder}/report")
    return read_store(spark, f"{folder}/report", ["timestamp", "country", "platform", "numberOfUsers"])


def sink_report_batch(report: DataFrame, store: str, mode: str = "replace_days") -> DataFrame:
    """Write a daily report into ``store`` replacing whole days; return the store."""
    spark = report.sparkSession
    write_by_day(report, store, mode=mode)
    return read_store(spark, store, ["timestamp", "country", "platform", "numberOfUsers"])


# ---------------------------------------------------------------- contracts


def _contract(spark: SparkSession, root: str, channel: str) -> DataFrame:
    return C.check_contract(_t(spark, root, "contract_inbox"), channel)


def contract_init(spark: SparkSession, root: str) -> DataFrame:
    return _contract(spark, root, "init")


def contract_purchase(spark: SparkSession, root: str) -> DataFrame:
    return _contract(spark, root, "in-app-purchase")


def contract_match(spark: SparkSession, root: str) -> DataFrame:
    return _contract(spark, root, "match")


def contract_check_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pass conforming documents on as typed events; quarantine the rest."""
    folder = _out(spark, out, "contracts")
    checked = stage(C.check_all(_t(spark, root, "contract_inbox")), job_folder(spark, "contracts-staging"))
    for channel in C.CONTRACTS:
        replace_output(C.typed_events(checked, channel), f"{folder}/events/{channel}")
    replace_output(
        checked.where(~F.col("conforms")).select("msg_id", "channel", "received_at", "body", "violations"),
        f"{folder}/quarantine",
    )
    return checked.select("msg_id", "channel", "conforms", "violations")


def contract_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.violation_summary(C.check_all(_t(spark, root, "contract_inbox")))


# ---------------------------------------------------------------- backfill and retention


REPORTS = {
    "daily_users": R.daily_users,
    "minute_purchases": R.minute_purchases,
    "minute_revenue_by_country": R.minute_revenue_by_country,
    "minute_match_users": R.minute_match_users,
    "minute_matches_by_country": R.minute_matches_by_country,
}


def compute_reports(p: E.PipelineResult) -> dict[str, DataFrame]:
    """All five reports from one validated and enriched event table."""
    purchases, matches = p.enriched_purchases(), p.enriched_matches()
    return {
        "daily_users": R.daily_users(p.valid_inits),
        "minute_purchases": R.minute_purchases(purchases),
        "minute_revenue_by_country": R.minute_revenue_by_country(purchases),
        "minute_match_users": R.minute_match_users(matches),
        "minute_matches_by_country": R.minute_matches_by_country(matches),
    }


def history_backfill(spark: SparkSession, root: str, out: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Validation, enrichment and all five reports over the whole history.

    The cleaned inits and the validated and enriched events are written once,
    as the backfill's own ``inits`` and ``events`` tables, and read back: that
    cuts their lineage, and every other output reads them. The events lie in a
    folder per type and outcome, so an output reads only the rows it holds. Every
    table is written in overwrite mode, so a rerun leaves the tables as after one run.
    """
    folder = _out(spark, out, "backfill")
    p = _pipeline(spark, root, hot_key_rows)
    inits = stage(p.inits, f"{folder}/inits")
    events = p.events.withColumn("outcome", E.event_outcome(E.accepted_event()))
    events = stage(events, f"{folder}/events", ["event_type", "outcome"])
    p = E.PipelineResult(inits=inits, events=E.judged_by_outcome(events))
    for topic, messages in enriched_messages(p).items():
        messages.write.mode("overwrite").parquet(f"{folder}/topics/{topic}")
    write_validated(p.inits.select(*CLEAN_INIT_COLUMNS), p.events, folder)
    write_unmatched(p, folder)
    counts = []
    for name, report in compute_reports(p).items():
        written = Observation()
        replace_output(report.observe(written, F.count(F.lit(1)).alias("rows")), f"{folder}/reports/{name}")
        counts.append((name, written.get["rows"]))
    return spark.createDataFrame(counts, "report string, rows bigint")


MINUTE_REPORTS = [
    "minute_purchases",
    "minute_revenue_by_country",
    "minute_match_users",
    "minute_matches_by_country",
]


def build_report_store(p: E.PipelineResult, store: str) -> None:
    """Write the five reports into one store partitioned by report name and UTC day."""
    for name, report in compute_reports(p).items():
        write_by_day(report, f"{store}/report={name}", mode=REPLACE_ALL)


def expire_reports(spark: SparkSession, store: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF) -> None:
    """Delete minute-report rows older than thirty days before ``as_of``.

    Whole expired days go without being read; daily report rows are kept.
    """
    for name in MINUTE_REPORTS:
        drop_rows_before(spark, f"{store}/report={name}", as_of - RETENTION)


def report_retention_job(spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF) -> DataFrame:
    """Build the report store, expire old minute rows, count survivors."""
    store = _out(spark, out, "report_store")
    p = _pipeline(spark, root)
    # Two reports read each event type, and only what enrichment keeps of it.
    events = stage(p.enriched_events().select(*REPORTED_FIELDS), job_folder(spark, "report-staging"), ["event_type"])
    build_report_store(E.PipelineResult(inits=p.inits, events=events), store)
    expire_reports(spark, store, as_of)
    # The timestamp is the one column that all reports have.
    rows = spark.read.schema("timestamp timestamp").parquet(store)
    return rows.groupBy("report", "timestamp").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- caller-supplied rules


def split_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Purchases marked by a rule (a known product id of ordinary length)."""
    purchases = _t(spark, root, "purchase_events")
    rule = (F.length("productId") >= 1) & (F.length("productId") <= 100) & (F.col("purchaseValue") >= 0)
    return mark_by_rule(purchases, rule).select("seq", "key", "productId", "purchaseValue", "passed")


def transform_chain_inits(spark: SparkSession, root: str) -> DataFrame:
    """Inits through a chain of steps: trim ids, add event time and date."""
    steps = [
        lambda df: df.withColumn("country", F.trim("country")).withColumn("platform", F.trim("platform")),
        lambda df: df.withColumn("timestamp", event_timestamp("time")),
        lambda df: df.withColumn("date", event_date("time")),
    ]
    return transform_chain(_t(spark, root, "init_events"), steps).select(
        "seq", "key", "country", "platform", "timestamp", "date"
    )


def joined_rule_chain_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with their profile, rules over both, then the profile dropped."""
    purchases = _t(spark, root, "purchase_events").select("seq", "key", "time", "purchaseValue")
    joined = Q.with_profile(purchases, _valid(spark, root))
    steps = [
        lambda df: df.withColumn("after_init", F.coalesce(F.col("time") > F.col("profile.time"), F.lit(False))),
        lambda df: df.withColumn("profile_country", F.col("profile.country")),
    ]
    return joined_rule_chain(joined, steps).select("seq", "key", "time", "purchaseValue", "after_init", "profile_country")


def report_selection(spark: SparkSession, root: str, per_country: bool = True) -> DataFrame:
    """The purchase minute report a configured job computes, from messages."""
    from gamepulse.streaming.minute_jobs import select_purchase_report

    decoded = D.well_formed(D.decode_messages(_t(spark, root, "wire_messages"), schemas.TOPIC_PURCHASE, keep_reason=True))
    name, report = select_purchase_report(decoded.where(F.col("time").isNotNull()), per_country=per_country)
    return report.withColumn("report", F.lit(name))
