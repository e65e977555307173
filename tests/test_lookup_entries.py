"""What events send to the players' states."""

from collections import Counter

from gamepulse.streaming.lookups import EVENT, STATELESS_SEQS, answer_profiles, keyed_state, lookup_entries
from gamepulse.streaming.jobs import _store_writer, read_stream_table, run_available


def test_a_player_in_two_roles_is_asked_for_once_and_answered_twice(spark, tmp_path):
    # Made up for the test: the first buyer is also the record's player, the second is not, the third has no id.
    rows = [(1, "u1", "u1"), (STATELESS_SEQS + 1, "u1", "u2"), (STATELESS_SEQS + 2, None, None)]
    made = spark.createDataFrame(rows, "seq long, key string, userId string")
    made.write.parquet(f"{tmp_path}/purchases")
    assert Counter(r.seq for r in lookup_entries(made, "purchase").where(f"role != '{EVENT}'").collect()) == {
        1: 1, STATELESS_SEQS + 1: 2, STATELESS_SEQS + 2: 1
    }
    stream = read_stream_table(spark, f"{tmp_path}/purchases", made.schema)
    with keyed_state(spark):
        run_available(_store_writer(answer_profiles(lookup_entries(stream, "purchase")), f"{tmp_path}/answers"))
    answers = spark.read.parquet(f"{tmp_path}/answers").where(f"role != '{EVENT}'").collect()
    assert sorted(((r.seq, r.role, r.player_id) for r in answers), key=repr) == sorted(
        ((seq, role, player) for seq, key, user in rows for role, player in (("key", key), ("buyer", user))), key=repr
    )
