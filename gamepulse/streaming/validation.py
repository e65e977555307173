"""Validation and enrichment of events as a stream.

The stream keeps no state of its own. Each micro-batch first publishes its lookup changes and its valid
inits; its events are then judged, by the same rules as in batch jobs, against all that has been published
so far. So the result does not depend on how the input is cut, a stream that is started again knows every
player, and events are neither copied nor grouped to find out whom they name.

A batch reads four narrow columns of all inits so far, which are far fewer than the events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gamepulse import schemas
from gamepulse.operators.asof import Spans
from gamepulse.plans import enrichment as E
from gamepulse.plans import quality as Q
from gamepulse.session import side_by_side
from gamepulse.sinks.store import publish_once
from gamepulse.streaming.histories import batch_events, name_as_of

CLEANED_INITS = StructType(
    [*schemas.INIT_EVENTS.fields, *(StructField(c, StringType()) for c in ("platform_id", "country_id", "reject_reason"))]
)
#: The columns of each event type that the outputs hold.
EVENT_FIELDS = {"purchase_events": E.PURCHASE_FIELDS, "match_events": E.MATCH_FIELDS}
#: The id column that each profile column of an event type is looked up by, besides the record key.
NAMED = {"purchase": {E.BUYER: "userId"}, "match": {E.PLAYER_A: "userA", E.PLAYER_B: "userB"}}
#: The columns that enrichment adds to each event type.
ADDED = {"purchase": ["country"], "match": ["countryA", "countryB"]}
#: The outcome of what passes validation and enrichment. Every other outcome is a side output.
ACCEPTED = {"init": "valid", "purchase": "enriched", "match": "enriched"}
#: No event type has more outcomes than this.
OUTCOMES = 4
NAMES = StructType([StructField("feed", StringType()), *schemas.LOOKUP_FEED.fields])


def _output_fields(name: str) -> list[StructField]:
    if name in ("init", "names"):
        return (CLEANED_INITS if name == "init" else NAMES).fields
    stored = schemas.TABLE_SCHEMAS[f"{name}_events"]
    return [*(stored[c] for c in EVENT_FIELDS[f"{name}_events"]), *(StructField(c, StringType()) for c in ADDED[name])]


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """What a stream has published below ``out`` of one event type, with ``outcome``, or its lookup ``names``; with ``batch``."""
    folders = [StructField("batch", IntegerType()), *([] if name == "names" else [StructField("outcome", StringType())])]
    return spark.read.schema(StructType([*_output_fields(name), *folders])).parquet(f"{out}/{name}")


def publish_outcomes(rows: DataFrame, kind: str, path: str) -> None:
    """Publish judged rows of one event type once, with a folder for each ``outcome``."""
    publish_once(rows.select(*(f.name for f in _output_fields(kind)), "outcome"), path, ["outcome"])


def attach_spans(events: DataFrame, profiles: Spans, roles: Mapping[str, str]) -> DataFrame:
    """Events of one type with a profile column per role, and ``profile``, that of the record key.

    The record key is nearly always one of the players in ``roles``; only other keys are looked up themselves.
    """
    other = F.col("key").isNotNull() & ~F.coalesce(F.col("key").isin(*map(F.col, roles.values())), F.lit(False))
    found = profiles.look_up(events.where(other), "key", "profile")
    found = events.where(~other).unionByName(found, allowMissingColumns=True)
    own = F.col("profile")
    for role, id_col in roles.items():
        found = profiles.look_up(found, id_col, role)
        own = F.when(F.col("key") == F.col(id_col), F.col(role)).otherwise(own)
    return found.withColumn("profile", own)


def judged_events(events: DataFrame, profiles: Spans, kind: str) -> DataFrame:
    """Events of one type with their ``outcome`` and, if that is ``enriched``, the countries of their players."""
    found = attach_spans(events, profiles, NAMED[kind]).withColumn("reject_reason", Q.event_reject_reason())
    if kind == "purchase":
        found = E.purchase_country_columns(found).withColumn("outcome", E.event_outcome(F.col("matched")))
    else:
        found = E.match_country_columns(found).withColumn("outcome", E.event_outcome(F.col("kept")))
    return found.withColumns(enriched_only(kind))


def enriched_only(kind: str) -> dict[str, Column]:
    """The columns that enrichment adds to an event type, null in events with another outcome."""
    return {c: F.when(F.col("outcome") == ACCEPTED[kind], F.col(c)) for c in ADDED[kind]}


def arriving_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of the streams in ``tables``, in a struct column named after its event type, or ``names`` for both feeds."""
    # Spark lists the sources of a batch in this order, so inits and names are never behind the events.
    columns = {"purchase_events": "purchase", "match_events": "match", "init_events": "init", "platform_feed": "names", "country_feed": "names"}
    rows = None
    for name, column in columns.items():
        if name in tables:
            table = tables[name]
            if column == "names":
                table = table.withColumn("feed", F.lit(name.removesuffix("_feed"))).select(*NAMES.names)
            row = table.select(F.struct(*[F.col(c) for c in table.columns]).alias(column))
            rows = row if rows is None else rows.unionByName(row, allowMissingColumns=True)
    return rows


def publish_batch(out: str, live: bool) -> Callable[[DataFrame, int], None]:
    """Publishes a batch of ``arriving_rows`` below ``out``; ``live`` if lookups are streams.

    ``init``, ``purchase`` and ``match`` hold every event in a folder per batch id and outcome: validated inits,
    enriched events and, apart from them, those rejected or without a known player. ``outcomes`` lists the outcome
    of every event. A batch that runs again writes only what is not complete.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, this = batch.sparkSession, f"batch={batch_id}"
        # Events that are sent again later join the outputs below batch 0; the stream does not know them.
        so_far = lambda name: published(spark, out, name).where(F.col("batch").between(0, batch_id))
        # A stream has a session of its own. Its tasks keep a file open per outcome, instead of sorting events by outcome.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OUTCOMES)
        batch = batch.persist()
        try:
            inits = batch_events(batch, "init")
            if live:
                publish_once(batch_events(batch, "names"), f"{out}/names/{this}")
                names = so_far("names").select("feed", F.col("key").alias("id"), "seq", F.col("value").alias("name"))
                inits = name_as_of(inits, names.distinct())
            publish_outcomes(inits.withColumn("outcome", E.init_outcome()), "init", f"{out}/init/{this}")
            profiles = Spans(so_far("init").where(F.col("outcome") == ACCEPTED["init"]), E.JUDGED_FIELDS)

            def judge(kind: str) -> None:
                judged = judged_events(batch_events(batch, kind), profiles, kind)
                publish_outcomes(judged, kind, f"{out}/{kind}/{this}")

            try:
                side_by_side(spark, judge, NAMED)
            finally:
                profiles.release()
        finally:
            batch.unpersist()
        outcomes = None
        for kind in ACCEPTED:
            stored = published(spark, out, kind).where(F.col("batch") == batch_id)
            rows = stored.select(F.lit(kind).alias("event_type"), "seq", "key", "outcome")
            outcomes = rows if outcomes is None else outcomes.union(rows)
        publish_once(outcomes, f"{out}/outcomes/{this}")

    return publish


def start_events(
    tables: Mapping[str, DataFrame],
    out: str,
    lookups: Mapping[str, DataFrame] | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
    **trigger,
) -> StreamingQuery:
    """Start validating and enriching the streams in ``tables`` into ``out``.

    ``tables`` holds ``init_events``, ``purchase_events`` and ``match_events``. With ``lookups``, stored tables named
    ``platform_feed`` and ``country_feed``, inits get the names these hold when the stream starts. Otherwise both feeds
    are streams in ``tables``, and an init gets the names that its ids had when it arrived.

    ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``. The caller waits for or stops
    the query that is returned; started again with the same ``out``, it resumes.
    """
    tables = {name: table.select(*EVENT_FIELDS.get(name, table.columns)) for name, table in tables.items()}
    if lookups is not None:
        tables["init_events"] = Q.clean_inits(tables["init_events"], lookups["platform_feed"], lookups["country_feed"])
    writer = arriving_rows(tables).writeStream.foreachBatch(publish or publish_batch(out, lookups is None))
    return writer.option("checkpointLocation", f"{out}/_checkpoint").trigger(**trigger or {"processingTime": "1 minute"}).start()
