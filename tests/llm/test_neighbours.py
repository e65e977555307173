"""Nearest neighbours of odd rows, over one shard and several, against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import neighbours


def brute_force(rows, queries, nearest):
    """A list of ``(vec_id, score)`` for every different query row, by id."""
    rows, found = sorted(set(rows)), defaultdict(list)
    for query in sorted(set(queries)):
        others = [r for r in rows if r != query and len(r[1]) == len(query[1])]
        scores = [(-float(np.dot(np.array(v, np.float32).astype(float), np.array(query[1], np.float32).astype(float))), i) for i, v in others]
        found[query[0]] += [(rank, i, round(-s, 9)) for rank, (s, i) in enumerate(sorted(scores)[:nearest], 1)]
    return found


@pytest.mark.parametrize("shard_rows,block_rows", [(32_000, 4_000), (150, 7)])
def test_repeats_shared_ids_and_mixed_lengths(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(11)
    vector = lambda n: tuple(float(x) for x in rng.normal(size=n).astype(np.float32))
    rows = [(i, vector(8)) for i in range(600)]
    rows[100] = (100, rows[40][1])
    rows += [rows[40]] * 30  # one row many times
    rows += [(i, rows[60][1]) for i in range(1000, 1040)]  # one vector under many ids
    rows += [(20, vector(8)), (20, vector(8)), (21, vector(8))]  # ids with several vectors
    rows += [(2000, vector(3)), (2001, vector(3)), (2020, vector(2)), (2003, (1.0,))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("NODE", F.lit(1)).repartition(5)
    queries = [r for r in rows if r[0] % 20 == 0]
    want = brute_force(rows, queries, 20)
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        got[r.query_id].append((r["rank"], r.vec_id, round(r.score, 9)))
    assert {q: len(v) for q, v in got.items()} == {q: len(v) for q, v in want.items() if v}
    same = sum((Counter(x[1:] for x in got[q]) & Counter(x[1:] for x in v)).total() for q, v in want.items())
    assert same >= 0.99 * sum(map(len, want.values()))
    assert sorted(got[100]) == want[100] and sorted(got[20]) == sorted(want[20])
