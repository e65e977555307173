"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order. A document's
own list is compared with each profile: every n-gram adds the difference of its two
ranks, or the list's length if the profile lacks it. The language with the smallest
sum, the *out-of-place distance*, is the prediction.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table
from .holdout import bounded_sample, fold

#: Length of the profiles.
RANKS = 300
#: Documents that the profiles are learned from, at most.
TRAINING_DOCS = 30_000
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _LETTERS[0][points]


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct one- to three-letter grams of a text as numbers, and their counts.

    Letters are lower-cased; a run of other characters is one word border, which
    pairs and triples may include.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(points)
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.zeros(len(points) + 2, np.int64)
    letters[1:-1] = np.where(letter, points, 0)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    a = letters[keep]
    pairs = a[:-1] << 21 | a[1:]
    grams = np.sort(np.concatenate([a[a > 0], pairs, pairs[:-1] << 21 | a[2:]]))
    new = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[new], np.diff(np.r_[new, len(grams)])


def top_grams(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent grams in order, the smaller number first on ties."""
    if len(grams) > RANKS:
        least = np.partition(counts, len(counts) - RANKS)[len(counts) - RANKS]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:RANKS]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and gram of each batch."""
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        counted = [ngrams(t.as_py()) for t in batch.column("text")]
        for language in sorted(set(languages)):
            mine = [counted[i] for i in np.flatnonzero(languages == language)]
            grams, at = np.unique(np.concatenate([g for g, _ in mine]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in mine]), len(grams)).astype(np.int64)
            yield pa.record_batch({"lang": pa.array([language] * len(grams), "string"), "gram": grams, "n": n})


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs`` (``text``, ``lang``)."""
    counts = docs.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    found: dict[str, np.ndarray] = {}
    for row in ranked.where(F.col("rank") <= RANKS).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams")).collect():
        found[row.lang] = np.array([g.gram for g in row.grams], np.int64)
    return found


class Profiles:
    """All profiles as one table of ranks, looked up by gram."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        # The last row stands for grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), k] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and from 0 to 1 how near it is; ties go to the first in the alphabet."""
        own = top_grams(*ngrams(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == own, at, len(self.grams))]
        distance = np.where(ranks < 0, RANKS, abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (RANKS * len(own))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with a struct ``language`` (``lang_pred``, ``score``) in place of the text.

    Texts without letters are ``und``.
    """
    table = Profiles(profiles)

    def predicted(texts: pa.Array) -> pa.Array:
        found = [table.predict(t.as_py()) for t in texts]
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, "string"), pa.array(scores, "float64")], ["lang_pred", "score"])

    predicted.__annotations__ = {}
    return docs.withColumn("language", F.arrow_udf(predicted, "lang_pred string, score double")("text")).drop("text")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one third of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    known = docs.where(F.col("lang").isNotNull() & (fold(3) != 1))
    profiles = learn_profiles(bounded_sample(known, TRAINING_DOCS))
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out, "language.*")
