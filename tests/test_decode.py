"""Decoding enriched JSON messages, malformed ones included."""

from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.plans.decode import decode_messages, quarantine

GOOD_MATCH = (
    '{"eventType": "match", "time": 60000, "userA": "a", "userB": "b", '
    '"userAPostmatchInfo": {"coinBalanceAfterMatch": 9000000000, "levelAfterMatch": 2, "device": "d", "platform": "p"}, '
    '"userBPostmatchInfo": null, "winner": "a", "gameTier": 3, "duration": 40, "countryA": "X", "countryB": "", "extra": 1}'
)


def _messages(spark, rows):
    data = [
        ("match_enriched", 0, i, None, b"k", v.encode() if isinstance(v, str) else v) for i, v in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.MESSAGES)


def test_decode_match_cases(spark):
    rows = [
        GOOD_MATCH,
        None,
        '{"eventType": "match", "time": ',
        GOOD_MATCH.replace('"time": 60000', '"time": "60000"'),
        GOOD_MATCH.replace('"levelAfterMatch": 2', '"levelAfterMatch": "2"'),
        '{"time": 5}',
        b"\xff\xfe{}",
        "[1]",
    ]
    out = {r.offset: r for r in decode_messages(_messages(spark, rows), "match_enriched", keep_reason=True).collect()}
    good = out[0]
    assert good._reason is None and good._corrupt_record is None
    assert good.userAPostmatchInfo.coinBalanceAfterMatch == 9000000000
    assert good.userBPostmatchInfo is None and good.countryB == ""
    assert good.timestamp.isoformat().startswith("1970-01-01T00:01")
    assert out[1]._reason == "null_value" and out[1]._corrupt_record is None
    assert out[2]._reason == "not_json" and out[2]._corrupt_record.startswith('{"eventType"')
    assert out[3]._reason == "wrong_type" and out[3].time is None
    assert out[4]._reason == "wrong_type" and out[4].userA is None
    assert out[5]._reason is None and out[5].time == 5 and out[5].userA is None
    assert out[6]._reason == "not_json"
    assert out[7]._reason == "not_json"


def test_quarantine_lists_only_malformed(spark):
    msgs = _messages(spark, [GOOD_MATCH, None, "{", '{"time": 1.5}'])
    got = sorted((r.offset, r.reason) for r in quarantine(msgs, ["match_enriched"]).collect())
    assert got == [(1, "null_value"), (2, "not_json"), (3, "wrong_type")]


def test_decode_is_the_same_on_a_stream(spark, tmp_path):
    msgs = _messages(spark, [GOOD_MATCH, "{"])
    msgs.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schemas.MESSAGES).parquet(str(tmp_path / "in"))
    decoded = decode_messages(stream, "match_enriched").withColumn("ok", F.col("_corrupt_record").isNull())
    q = decoded.writeStream.format("memory").queryName("decoded_test").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.offset, r.ok) for r in spark.sql("select offset, ok from decoded_test").collect())
    assert got == [(0, True), (1, False)]
