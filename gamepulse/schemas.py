"""Declared schemas of the event records, lookup feeds and message tables.

Field names follow the event records' own names. Every event table carries
two envelope columns besides its payload: ``key`` (the record key, the
player id the producer used) and ``seq`` (arrival order, comparable across
all event tables and the lookup feeds; larger arrived later).
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTMATCH_INFO = T.StructType(
    [
        T.StructField("coinBalanceAfterMatch", T.LongType()),
        T.StructField("levelAfterMatch", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

ENVELOPE = [
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
]

INIT_PAYLOAD = [
    T.StructField("eventType", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("userId", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
]

PURCHASE_PAYLOAD = [
    T.StructField("eventType", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("purchaseValue", T.DoubleType()),
    T.StructField("userId", T.StringType()),
    T.StructField("productId", T.StringType()),
]

MATCH_PAYLOAD = [
    T.StructField("eventType", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("userA", T.StringType()),
    T.StructField("userB", T.StringType()),
    T.StructField("userAPostmatchInfo", POSTMATCH_INFO),
    T.StructField("userBPostmatchInfo", POSTMATCH_INFO),
    T.StructField("winner", T.StringType()),
    T.StructField("gameTier", T.LongType()),
    T.StructField("duration", T.LongType()),
]

INIT_EVENTS = T.StructType(ENVELOPE + INIT_PAYLOAD)
PURCHASE_EVENTS = T.StructType(ENVELOPE + PURCHASE_PAYLOAD)
MATCH_EVENTS = T.StructType(ENVELOPE + MATCH_PAYLOAD)

LOOKUP_FEED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CONTRACT_INBOX = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Payloads of the enriched JSON messages on the three report topics.
ENRICHED_INIT = T.StructType(INIT_PAYLOAD)
ENRICHED_PURCHASE = T.StructType(PURCHASE_PAYLOAD + [T.StructField("country", T.StringType())])
ENRICHED_MATCH = T.StructType(
    MATCH_PAYLOAD
    + [T.StructField("countryA", T.StringType()), T.StructField("countryB", T.StringType())]
)

TABLE_SCHEMAS = {
    "init_events": INIT_EVENTS,
    "purchase_events": PURCHASE_EVENTS,
    "match_events": MATCH_EVENTS,
    "platform_feed": LOOKUP_FEED,
    "country_feed": LOOKUP_FEED,
    "wire_messages": MESSAGES,
    "contract_inbox": CONTRACT_INBOX,
}

# Report topics and the payload each carries.
TOPIC_INIT = "init_enriched"
TOPIC_PURCHASE = "in_app_purchase_enriched"
TOPIC_MATCH = "match_enriched"
TOPIC_PAYLOADS = {
    TOPIC_INIT: ENRICHED_INIT,
    TOPIC_PURCHASE: ENRICHED_PURCHASE,
    TOPIC_MATCH: ENRICHED_MATCH,
}
