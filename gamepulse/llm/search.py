"""Ranked lexical search of all documents for a set of items.

Each document is reduced to the terms that any item has, with an integer impact per term
that saturates with its frequency and falls with the document's length. Items are cut into
tiles with a compact vocabulary of their own. A tile of term weights times a tile of document
impacts, as dense float64 matrices, gives the scores of all its pairs at once. All
values are whole numbers and a vocabulary tile is narrow enough for its sums to stay below
2^53, so the products are exact; sums over vocabulary tiles are 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, store

#: Bytes of item text that one pass over the documents takes; more items take more passes.
ITEM_BYTES = 16 << 20
#: Items, terms and documents per tile.
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 256, 2048, 1024
#: Impacts are below this, as ``1000 * tf`` is part of what they are divided by.
MOST_IMPACT = 1_000_000
#: Stands for a missing document id, which sorts last.
NO_ID = 2**63 - 1


def _letters() -> bytes:
    """Lower-cases A-Z and blanks every other ASCII character but digits and letters."""
    keep = lambda c: c >= 0x80 or chr(c).isalnum()
    return bytes(ord(chr(c).lower()) if c < 0x80 and keep(c) else c if keep(c) else 0x20 for c in range(256))


LETTERS = _letters()


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, in UTF-8; only A-Z is lower-cased."""
    return text.encode().translate(LETTERS).split()


def _reduce(vocabulary):
    """Counts each document's terms, and the occurrences of those in the vocabulary (numbered from 1)."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py() or "")
                ids = np.fromiter(map(number, words, repeat(0)), np.int32, len(words))
                some, times = np.unique(ids[ids > 0], return_counts=True)
                sizes.append(len(words))
                found.append(some)
                counts.append(times)
            lists = [pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"]
            )

    return reduce


class Tile:
    """Some items' term weights, in blocks of a vocabulary of their own."""

    def __init__(self, numbers: range, item_terms: list[list[int]], weights: np.ndarray):
        self.numbers = np.array(numbers)
        own = np.unique(np.array([t for found in item_terms for t in found], np.int64))
        width = int(min(TILE_TERMS, (2**53 - 1) // (MOST_IMPACT * max(weights.max(initial=1), 1))))
        self.blocks = []
        for at in range(0, len(own), width):
            block = own[at : at + width]
            matrix = np.zeros((len(block), len(item_terms)))
            for column, found in enumerate(item_terms):
                inside = np.intersect1d(block, np.array(found, np.int64))
                matrix[np.searchsorted(block, inside), column] = weights[inside]
            self.blocks.append((block, matrix))

    def scores(self, docs: int, rows: np.ndarray, found: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The score of every document for every item; document, term and impact are given per occurrence."""
        total = np.zeros((docs, len(self.numbers)), np.int64)
        for block, matrix in self.blocks:
            column = np.minimum(np.searchsorted(block, found), len(block) - 1)
            inside = block[column] == found
            dense = np.zeros((docs, len(block)))
            dense[rows[inside], column[inside]] = impacts[inside]
            total += (dense @ matrix).astype(np.int64)
        return total


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> list[np.ndarray]:
    """The ``top`` rows of each item, by falling score, then by document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    start = np.flatnonzero(np.r_[True, item[1:] != item[:-1]]) if len(item) else np.zeros(0, int)
    place = np.arange(len(item)) - np.repeat(start, np.diff(np.r_[start, len(item)]))
    return [values[place < top] for values in (item, doc, score)]


def _rank(tiles, n_docs: int, n_terms: int, top: int):
    """Each task's best documents for every item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[np.zeros(0, np.int64)] * 3 for _ in tiles.value]
        # The score that a document needs to be among an item's best so far; equal ones may win by their id.
        needed = [np.ones(len(tile.numbers), np.int64) for tile in tiles.value]
        for batch in (b.slice(at, TILE_DOCS) for b in batches for at in range(0, len(b), TILE_DOCS)):
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            # Python integers: the product may pass 64 bits in very large corpora.
            length = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
            found, counts = (batch.column(k).flatten().to_numpy() for k in (2, 3))
            rows = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
            for k, tile in enumerate(tiles.value):
                scores = tile.scores(len(batch), rows, found, impacts)
                row, column = np.nonzero(scores >= needed[k])
                new = [column, ids[row], scores[row, column]]
                best[k] = _best(*(np.concatenate(pair) for pair in zip(best[k], new)), top)
                item, _, score = best[k]
                full = np.flatnonzero(np.bincount(item, minlength=len(needed[k])) == top)
                last = np.searchsorted(item, full, side="right") - 1
                needed[k][full] = score[last]
        for tile, (item, doc, score) in zip(tiles.value, best):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (tile.numbers[item], doc, score))), ["item", "doc_id", "score"])

    return rank


def _search(docs: DataFrame, items: list, top: int) -> DataFrame:
    """One pass for items that fit into a task."""
    spark = docs.sparkSession
    item_terms = [sorted(set(terms(item.text))) for item in items]
    vocabulary = {term: k for k, term in enumerate(sorted({t for found in item_terms for t in found}), 1)}
    known = spark.sparkContext.broadcast(vocabulary)
    reduced = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _reduce(known), "doc_id long, n long, terms array<int>, counts array<long>"
    )
    reduced = store(reduced.where("n > 0"), "document-terms")
    n_docs, n_terms = reduced.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    # At most one row per term of the items.
    for term, df in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    numbered = [[vocabulary[t] for t in found] for found in item_terms]
    cut = [range(at, min(at + TILE_ITEMS, len(items))) for at in range(0, len(items), TILE_ITEMS)]
    tiles = spark.sparkContext.broadcast([Tile(part, numbered[part.start : part.stop], weights) for part in cut])
    best = reduced.select("doc_id", "n", "terms", "counts").mapInArrow(
        _rank(tiles, n_docs, n_terms, top), "item long, doc_id long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "item long, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each item, with a score above 0.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored. A
    document scores for each term that it shares with the item, more for rare terms and
    in short documents. Ties go to the smaller ``doc_id``, a missing one coming last. Null or
    blank texts have no terms. Repeated documents are ranked one by one; an item that is
    repeated with the same text counts once.
    """
    asked = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / ITEM_BYTES) or 1
    found = None
    for k in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        part = _search(docs, some, top)
        found = part if found is None else found.union(part)
    return found


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
