"""Ranked search against scores computed one by one."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamepulse.llm import search
from stored_tables import data_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Made up for the test: nulls, repeats, ties, texts without terms, characters beyond ASCII.
DOCS = [
    (None, "red fox"),
    (1, "red fox"),
    (2, "Red-Fox!"),
    (2, "red fox"),
    (3, None),
    (4, " -- "),
    (5, "Été fox_fox fox"),
    (6, "the " * 5000 + "fox"),
    (7, "unrelated words only"),
]
ITEMS = [(1, "a red fox"), (1, "a red fox"), (2, None), (3, "Été"), (4, "nothing here"), (5, "fox fox FOX the"), (6, "")]


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c, n in counted:
            m = 100 - 90 + 90 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text))
                if t in c
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=lambda row: row[:2])


@pytest.mark.parametrize("tiles", [None, (2, 2, 3, 20)])
def test_ranks_equal_scores_computed_one_by_one(spark, monkeypatch, tiles):
    # Small tiles and passes, so that every sum crosses their borders.
    if tiles:
        for name, size in zip(("TILE_ITEMS", "TILE_TERMS", "TILE_DOCS", "ITEM_BYTES"), tiles):
            monkeypatch.setattr(search, name, size)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("N", F.lit(1))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    cases = [(docs, items, 3), (docs.limit(0), items, 3), (docs, items.limit(0), 3)]
    if not tiles:
        folder = data_dir("sf0.001")
        cases.append((spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), 10))
    for docs, items, top in cases:
        plain = lambda table, *columns: [tuple(r) for r in table.select(*columns).collect()]
        want = brute_force(plain(docs, "doc_id", "text"), plain(items, "item_id", "text"), top)
        found = search.ranked_search(docs, items, top).collect()
        assert sorted(map(tuple, found), key=lambda row: row[:2]) == want
