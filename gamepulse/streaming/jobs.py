"""Streaming jobs over the stored tables, one function per named job.

Each job reads stored tables as file streams, runs a Structured Streaming
query with its own checkpoint next to its durable store, waits until the
available input is consumed (``availableNow``) and returns the store's
content. Jobs whose results depend on the order of arrival publish the stored
history part by part (see ``replay``) and run to the end after each part, on the
same checkpoint. ``start_minute_report`` starts a report that keeps running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gamepulse import schemas
from gamepulse.functions.time import MINUTE_MS, event_timestamp
from gamepulse.operators.asof import as_of_join
from gamepulse.plans import decode as D
from gamepulse.plans import quality as Q
from gamepulse.session import job_folder
from gamepulse.sinks.store import path_exists, publish_once, stage
from gamepulse.sources.messages import read_stream_table, stream_messages
from gamepulse.sources.tables import read_table, table_path
from gamepulse.streaming import minute_jobs as M
from gamepulse.streaming.histories import FIELDS, batch_events, batch_profiles, events_with_histories
from gamepulse.streaming.lookups import ROLES, asked_players, keyed_state
from gamepulse.streaming.reingestion import send_again
from gamepulse.streaming.replay import publish_tables
from gamepulse.streaming.validation import ACCEPTED, EVENT_FIELDS, publish_batch, published, start_events

DEFAULT_REPLAY_PARTS = 4


def run_available(writer: DataStreamWriter) -> None:
    """Start a stream writer with ``availableNow`` and wait for it to finish."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _store_writer(report: DataFrame, store: str) -> DataStreamWriter:
    """Appends to a durable store, with the checkpoint beside it."""
    return (
        report.writeStream.format("parquet")
        .outputMode("append")
        .option("path", store)
        .option("checkpointLocation", f"{store}/_checkpoint")
    )


# ---------------------------------------------------------------- minute reports from messages


def decoded_stream(messages: DataFrame, topic: str) -> DataFrame:
    """Well-formed decoded messages of ``topic``; malformed ones are skipped."""
    return D.well_formed(D.decode_messages(messages, topic, keep_reason=True))


REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "minute_purchases": (schemas.TOPIC_PURCHASE, M.purchase_minute_report),
    "minute_revenue_by_country": (schemas.TOPIC_PURCHASE, M.purchase_country_minute_report),
    "minute_match_users": (schemas.TOPIC_MATCH, M.match_minute_report),
    "minute_matches_by_country": (schemas.TOPIC_MATCH, M.match_country_minute_report),
}


def _minute_writer(messages: DataFrame, report_name: str, store: str) -> DataStreamWriter:
    topic, build = REPORTS[report_name]
    return _store_writer(build(decoded_stream(messages, topic)), store)


def start_minute_report(
    messages: DataFrame, report_name: str, store: str, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Start a minute report that keeps running and picks up new messages every ``processing_time``.

    The caller waits for or stops the query that is returned.
    """
    return _minute_writer(messages, report_name, store).trigger(processingTime=processing_time).start()


def run_minute_report(messages: DataFrame, report_name: str, store: str) -> DataFrame:
    """Run one watermarked minute report over the messages at hand into ``store``."""
    run_available(_minute_writer(messages, report_name, store))
    return messages.sparkSession.read.parquet(store)


def _minute_job(spark: SparkSession, root: str, report_name: str, out: str | None) -> DataFrame:
    store = out or job_folder(spark, report_name)
    return run_minute_report(stream_messages(spark, root), report_name, store)


def purchase_minute_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _minute_job(spark, root, "minute_purchases", out)


def purchase_country_minute_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _minute_job(spark, root, "minute_revenue_by_country", out)


def match_minute_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _minute_job(spark, root, "minute_match_users", out)


def match_country_minute_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _minute_job(spark, root, "minute_matches_by_country", out)


def live_players_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct players of purchases and matches per minute and country, each minute written once."""
    store, messages = out or job_folder(spark, "live_players"), stream_messages(spark, root)
    decoded = [decoded_stream(messages, topic) for topic in (schemas.TOPIC_PURCHASE, schemas.TOPIC_MATCH)]
    run_available(_store_writer(M.live_players_report(*decoded), store))
    return spark.read.parquet(store)


def sink_report_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The purchase minute report appended exactly once, also when the query is started again."""
    store = out or job_folder(spark, "sink_report_stream")
    purchase_minute_job(spark, root, store)
    return purchase_minute_job(spark, root, store)


def stream_checkpoint_resume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-country match report, stopped and resumed from its checkpoint."""
    store = out or job_folder(spark, "checkpoint_resume")
    match_country_minute_job(spark, root, store)
    return match_country_minute_job(spark, root, store)


def source_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every message delivered once to a durable copy, also across a restart."""
    store = out or job_folder(spark, "source_stream")
    for _ in range(2):
        run_available(_store_writer(stream_messages(spark, root), store))
    return spark.read.parquet(store).select(*[f.name for f in schemas.MESSAGES.fields])


# ---------------------------------------------------------------- windows and watermarks on purchases


def _purchase_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_stream_table(spark, table_path(root, "purchase_events"), schemas.PURCHASE_EVENTS)


def tumbling_counts(purchases: DataFrame, width: str = "1 minute") -> DataFrame:
    rows = purchases.withColumn("_ts", event_timestamp("time"))
    agg = rows.groupBy(F.window("_ts", width).alias("w")).agg(F.count(F.lit(1)).alias("purchases"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases"
    )


def latest_windows(changes: DataFrame) -> DataFrame:
    """Each window as the last batch that changed it left it; ``changes`` has the batch id as ``batch``."""
    return changes.groupBy("window_start", "window_end").agg(F.max_by("purchases", "batch").alias("purchases"))


def stream_tumbling_window(spark: SparkSession, root: str, out: str | None = None, width: str = "1 minute") -> DataFrame:
    """Purchases per fixed window, kept up to date; no row is dropped as late.

    A micro-batch writes only the windows that it changed.
    """
    folder = out or job_folder(spark, "tumbling")
    purchases = read_table(spark, root, "purchase_events")
    for _ in publish_tables({"purchases": purchases}, f"{folder}/live", F.col("seq"), parts=2):
        stream = read_stream_table(spark, f"{folder}/live/purchases/*", purchases.schema)
        writer = (
            tumbling_counts(stream, width)
            .writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: stage(changed, f"{folder}/store/batch={batch_id}") and None)
            .option("checkpointLocation", f"{folder}/_checkpoint")
        )
        run_available(writer)
    return latest_windows(spark.read.parquet(f"{folder}/store"))


def watermarked_counts(purchases: DataFrame, delay: str) -> DataFrame:
    rows = purchases.withColumn("_ts", event_timestamp("time")).withWatermark("_ts", delay)
    agg = rows.groupBy(F.window("_ts", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("purchases"))
    return agg.select(F.col("w.start").alias("window_start"), "purchases")


def stream_watermark(spark: SparkSession, root: str, out: str | None = None, delay: str = "10 minutes") -> DataFrame:
    """Each minute emitted once, after event time has moved ``delay`` past it."""
    store = out or job_folder(spark, "watermark")
    run_available(_store_writer(watermarked_counts(_purchase_stream(spark, root), delay), store))
    return spark.read.parquet(store)


LATE_AFTER_MS = 600_000


def late_count(latest: dt.datetime | None) -> Column:
    """How many purchases belong to a minute that was already closed when they arrived.

    ``latest`` is the latest event time seen before. A minute closes once that is ten minutes past its end.
    """
    if latest is None:
        return F.lit(0).cast("long")
    closed = F.lit(int(latest.timestamp() * 1000) - LATE_AFTER_MS)
    return F.count_if(F.col("time") - F.pmod("time", F.lit(MINUTE_MS)) + MINUTE_MS <= closed)


def late_data_report(messages: DataFrame, folder: str, parts: int = DEFAULT_REPLAY_PARTS) -> DataFrame:
    """Purchases per minute from messages streamed in order of arrival, and the number of late ones.

    Late purchases are counted as rows while they pass through the stream, before they are
    aggregated; their number stands on every row.
    """
    spark, latest, late = messages.sparkSession, None, 0
    for _ in publish_tables({"messages": messages}, f"{folder}/live", F.unix_micros("timestamp"), parts):
        stream = read_stream_table(spark, f"{folder}/live/messages/*", schemas.MESSAGES)
        purchases = decoded_stream(stream, schemas.TOPIC_PURCHASE).observe("purchases", late_count(latest).alias("late"))
        query = _store_writer(M.purchase_minute_report(purchases), f"{folder}/store").trigger(availableNow=True).start()
        query.awaitTermination()
        for progress in query.recentProgress:
            late += (progress.observedMetrics.get("purchases") or {"late": 0})["late"]
            newest = progress.eventTime.get("max")
            if newest:
                latest = max(filter(None, (latest, dt.datetime.fromisoformat(newest))))
    return spark.read.parquet(f"{folder}/store").select(
        "timestamp", F.col("purchaseCount").alias("purchases"), F.lit(late).cast("long").alias("late_rows_dropped")
    )


def stream_late_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Purchases counted while their minute is open, and the number of those that came too late."""
    return late_data_report(read_table(spark, root, "wire_messages"), out or job_folder(spark, "late_data"))


# ---------------------------------------------------------------- validation and enrichment

EVENT_TABLES = ("init_events", "purchase_events", "match_events")
LOOKUP_FEEDS = ("platform_feed", "country_feed")


def _stored(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def _replay_events(
    spark: SparkSession, root: str, out: str, *, parts: int, live_lookups: bool = False, publish=None
) -> DataFrame:
    """The validation stream over stored events that arrive in parts, stopped and resumed after each."""
    arriving = _stored(spark, root, (*EVENT_TABLES, *LOOKUP_FEEDS) if live_lookups else EVENT_TABLES)
    for name, fields in EVENT_FIELDS.items():
        arriving[name] = arriving[name].select(*fields)
    lookups = None if live_lookups else _stored(spark, root, LOOKUP_FEEDS)
    # What arrives all at once is streamed from where it is stored.
    arrivals = publish_tables(arriving, f"{out}/live", F.col("seq"), parts) if parts > 1 else [0]
    for _ in arrivals:
        places = {name: f"{out}/live/{name}/*" if parts > 1 else table_path(root, name) for name in arriving}
        tables = {name: read_stream_table(spark, places[name], t.schema) for name, t in arriving.items()}
        start_events(tables, out, lookups, publish, availableNow=True).awaitTermination()
    return spark.read.parquet(f"{out}/outcomes").select("event_type", "seq", "key", "outcome")


def quality_enrichment_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation and enrichment as a stream, stopped and resumed between the parts."""
    return _replay_events(spark, root, out or job_folder(spark, "event_stream"), parts=2)


def live_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation and enrichment with lookups that change while the stream runs.

    ``validation.start_events`` starts the same stream over growing folders and keeps it running.
    """
    return _replay_events(spark, root, out or job_folder(spark, "live_events"), parts=3, live_lookups=True)


def side_output_reingestion_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What becomes of rejected and unmatched events that are sent again after all others."""
    folder = out or job_folder(spark, "reingestion")
    _replay_events(spark, root, folder, parts=1, live_lookups=True)
    return send_again(spark, folder, *_stored(spark, root, LOOKUP_FEEDS).values())


def stream_batch_retry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The validation stream with every micro-batch published twice under its id, as after a failure."""
    folder = out or job_folder(spark, "batch_retry")
    publish = publish_batch(folder, live=False)

    def twice(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id)
        publish(batch, batch_id)

    return _replay_events(spark, root, folder, parts=2, publish=twice)


def publish_profiles(folder: str) -> Callable[[DataFrame, int], None]:
    """Publishes, below ``folder``, the profile of every player that an event of a batch names, one row per role."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        received = stage(batch, f"{folder}/received/batch={batch_id}")
        asked = [
            batch_events(received, kind).select(F.lit(kind).alias("event_type"), "seq", F.inline(asked_players(kind)))
            for kind in ROLES
        ]
        found = as_of_join(asked[0].union(asked[1]), batch_profiles(received), event_key="player", values=FIELDS, into="profile")
        fields = [F.col(f"profile.{c}").alias(f"profile_{c}") for c in FIELDS]
        one_role = F.explode(F.split("role", " ")).alias("role")
        answers = found.select("event_type", "seq", one_role, F.col("player").alias("player_id"), *fields)
        publish_once(answers, f"{folder}/store/batch={batch_id}")

    return publish


def profile_lookup_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The profile of every player that a purchase or match names, as of the event's arrival, from keyed state."""
    folder = out or job_folder(spark, "profile_lookups")
    arriving, lookups = _stored(spark, root, EVENT_TABLES), _stored(spark, root, LOOKUP_FEEDS)
    for kind, roles in ROLES.items():
        arriving[f"{kind}_events"] = arriving[f"{kind}_events"].select("seq", *roles.values())
    for _ in publish_tables(arriving, f"{folder}/live", F.col("seq"), parts=2):
        tables = {name: read_stream_table(spark, f"{folder}/live/{name}/*", t.schema) for name, t in arriving.items()}
        writer = (
            events_with_histories(tables, lookups)
            .writeStream.outputMode("update")
            .foreachBatch(publish_profiles(folder))
            .option("checkpointLocation", f"{folder}/_checkpoint")
        )
        with keyed_state(spark):
            run_available(writer)
    return spark.read.parquet(f"{folder}/store").drop("batch")


def latest_profile_stream(inits: DataFrame, platform_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """The latest valid init of every player in a stream of inits, as an aggregate that Spark keeps in its state."""
    valid = Q.valid_inits(Q.clean_inits(inits, platform_feed, country_feed)).where(F.col("key").isNotNull())
    return valid.groupBy("key").agg(F.max(F.struct(*Q.PROFILE_FIELDS)).alias("profile"))


def stored_profiles(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The profile table as the last completed batch of a ``latest_profile_stream`` left it in its state."""
    state = spark.read.format("statestore").load(checkpoint)
    profile = F.col(f"value.`{state.schema['value'].dataType.names[0]}`")
    return state.select("key.key", *[profile[c].alias(c) for c in Q.PROFILE_FIELDS])


def profile_state_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest valid init per player, kept across micro-batches; each batch publishes the profiles it changed."""
    folder = out or job_folder(spark, "profile_state")
    inits, lookups = read_table(spark, root, "init_events"), _stored(spark, root, LOOKUP_FEEDS)
    for _ in publish_tables({"init_events": inits}, f"{folder}/live", F.col("seq"), parts=2):
        stream = read_stream_table(spark, f"{folder}/live/init_events/*", inits.schema)
        writer = (
            latest_profile_stream(stream, *lookups.values())
            .writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: stage(changed, f"{folder}/changes/batch={batch_id}") and None)
            .option("checkpointLocation", f"{folder}/_checkpoint")
        )
        run_available(writer)
    return stored_profiles(spark, f"{folder}/_checkpoint")


def live_minute_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw events through the validation stream into the purchase minute report.

    The second query reads the enriched purchases the first one publishes,
    each batch folder once, and runs the watermarked report on them.
    """
    folder = out or job_folder(spark, "live")
    _replay_events(spark, root, folder, parts=1)
    purchases = read_stream_table(spark, f"{folder}/purchase", published(spark, folder, "purchase").schema)
    enriched = purchases.where(F.col("outcome") == ACCEPTED["purchase"]).withColumn("timestamp", event_timestamp("time"))
    report, store = M.purchase_minute_report(enriched), f"{folder}/report"
    run_available(_store_writer(report, store))
    # Without any purchase the report's stream has no batch, and so no store.
    return spark.read.parquet(store) if path_exists(spark, store) else spark.createDataFrame([], report.schema)
