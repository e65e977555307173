"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters of other scripts become Latin ones, and
digits and signs inside a word become the letters they stand for. Those at the end may
also be meant as they are, so such words have several readings. One Aho-Corasick
automaton then finds all lexicon entries. Entries are whole words or word
beginnings, weighted by how much likelier they are in toxic documents. Exception
phrases are longer entries, an entry with the word before or after it, that labelled
documents show to be harmless; what they cover does not count. The weights found are
normalised by the text's length and turned into a probability.

The lexicon, its exceptions and the final curve are learned from labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, store
from .holdout import bounded_sample, fold

#: Letters that look like Latin ones, in themselves or as capitals: Cyrillic, Greek and small capitals.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝвкмнтүѵ" "αοενικρτυχβζμη" "ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ",
    "aeopcyxijsdhqwbkmhtyv" "aoevikptuxbzmn" "abcdefghijklmnoprstuvwyz",
)
#: Capitals that look like another letter than their small forms; a slash is kept for further readings.
CAPITALS = str.maketrans("ΝΥΗ/", "NYH ")
#: Letters that digits and signs inside a word stand for.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")
DISGUISED = re.compile(r"(?<![\w@$!|])(?=[\w@$!|]*[^\W\d_])[\w@$!|]*[\d@$!|][^\W\d_](?:[\w@$!|]*\w)?")
#: Letters, and the stand-ins after them: first those that are part of the word either way.
ENDING = re.compile(r"(?<![^\W_])([^\W\d_]++)(?=[013457@$!|])([013457]*+)([013457@$!|]*+)(?![^\W_])")
WORD = re.compile(r"[^\W_]+(?:/[^\W_]+)*")
FURTHER = re.compile(r"/[^ ]+")
READINGS = re.compile(r"[^ /]+/[^ ]+")

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_DOCS = 30_000
#: Documents that must support an entry of the lexicon, and those that must support an exception.
ENTRY_SUPPORT, EXCEPTION_SUPPORT = 4, 3
PREFIXES = range(3, 10)


def _readings(found: re.Match) -> str:
    """A word as it stands, and with its ending undone; exclamation marks after it may be a letter or none."""
    bare = found[0].rstrip("!")
    undone = [bare, found[0][: len(bare) + 1]]
    return "/".join(dict.fromkeys([found[1] + found[2], *(w.translate(STAND_INS) for w in undone)])) + f" {found[3]}"


def read_text(text: str) -> str:
    """Lower-case words, each between single spaces, with disguises undone.

    A word that ends in stand-ins, as in ``covid10`` or ``sh17``, is kept, and its
    further readings follow after slashes.
    """
    text = unicodedata.normalize("NFKC", text).translate(CAPITALS).lower().translate(LOOKALIKES)
    text = DISGUISED.sub(lambda found: found[0].translate(STAND_INS), text)
    text = ENDING.sub(_readings, text)
    return f" {' '.join(WORD.findall(text))} "


def first_readings(read: str) -> str:
    """A text from ``read_text`` with the first reading of each word."""
    return FURTHER.sub("", read) if "/" in read else read


def fold_text(text: str) -> str:
    """Lower-case words, each between single spaces, with the disguises undone that have one reading."""
    return first_readings(read_text(text))


def candidates(folded: str) -> set[str]:
    """Words (with a space on both sides) and word beginnings (with one in front) of a folded text."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in PREFIXES if len(w) > k}


def phrases(folded: str, entries: set[str]) -> set[str]:
    """Lexicon words together with the word before or after them."""
    words = folded.split()
    return {
        f" {a} {b} " for a, b in zip(words, words[1:]) if not entries.isdisjoint((f" {a} ", f" {b} "))
    }


def _count_candidates(toxic: bool, among: set[str] | None, find=candidates):
    """A map that counts in how many documents each candidate occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for folded in batch.column("folded"):
                here = find(first_readings(folded.as_py()))
                found.update(here if among is None else here & among)
        yield pa.record_batch({"entry": pa.array(found.keys(), "string"), "n": pa.array(found.values(), "int64")})

    return count


def _document_counts(docs: DataFrame, find, least: int) -> dict[str, tuple[int, int]]:
    """For the candidates of at least ``least`` toxic documents: how many toxic and other documents have them."""
    shape = "entry string, n long"
    toxic = docs.where("toxic = 1").mapInArrow(_count_candidates(True, None, find), shape)
    often = toxic.groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # The training documents are a bounded sample, and so is what several of them share.
    bad = {r.entry: r.n for r in often.collect()}
    other = docs.where("toxic = 0").mapInArrow(_count_candidates(False, set(bad), find), shape)
    good = {r.entry: r.n for r in other.groupBy("entry").agg(F.sum("n").alias("n")).collect()}
    return {entry: (n, good.get(entry, 0)) for entry, n in bad.items()}


class Lexicon:
    """Weighted entries and exception phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: set[str]):
        self.weights, self.exceptions = weights, exceptions
        self.found = ahocorasick.Automaton()
        for entry in {**weights, **dict.fromkeys(exceptions, 0.0)}:
            self.found.add_word(entry, entry)
        if len(self.found):
            self.found.make_automaton()

    def total(self, folded: str) -> float:
        """The weights found outside exceptions; of entries that begin alike, the strongest counts.

        Of several readings of a word, the first with the most weight counts.
        """
        if not len(self.found):
            return 0.0
        if "/" in folded:
            folded = READINGS.sub(lambda found: max(found[0].split("/"), key=lambda w: self.total(f" {w} ")), folded)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for last, entry in self.found.iter(folded):
            start = last - len(entry) + 1
            if entry in self.exceptions:
                excused.append((start, last))
            else:
                best[start] = max(best.get(start, 0.0), self.weights[entry])
        for start, last in excused:
            for covered in [s for s in best if start <= s < last]:
                del best[covered]
        return sum(best.values())


def density(total: float, folded: str) -> float:
    """The weight found, against the number of characters: long texts need more than short ones, but not in proportion."""
    return total / (1 + len(first_readings(folded)) / 3000) ** 0.25


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """The lexicon that labelled documents (``folded``, ``toxic``) support."""
    n_bad, n_good = docs.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    weights: dict[str, float] = {}
    counts = _document_counts(docs, candidates, ENTRY_SUPPORT)
    for entry, (bad, good) in sorted(counts.items(), key=lambda x: (len(x[0]), x[0])):
        weight = float(np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1)))
        # An entry must mark toxic documents far more often than others, and add to the entries it begins with.
        shorter = max((weights.get(entry[:k], 0.0) for k in range(4, len(entry))), default=0.0)
        if weight > 3 and bad > 2 * good and weight > shorter + 0.7:
            weights[entry] = weight
    entries = {e for e in weights if e.endswith(" ")}
    harmless = docs.where("toxic = 0").mapInArrow(
        _count_candidates(False, None, lambda folded: phrases(folded, entries)), "entry string, n long"
    )
    often = harmless.groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= EXCEPTION_SUPPORT)
    common = {r.entry: r.n for r in often.collect()}
    toxic = docs.where("toxic = 1").mapInArrow(
        _count_candidates(True, set(common), lambda folded: phrases(folded, entries)), "entry string, n long"
    )
    against = {r.entry for r in toxic.groupBy("entry").agg(F.sum("n")).collect()}
    return Lexicon(weights, set(common) - against)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull toward zero."""
    if len(x) == 0:
        return 1.0, -3.0
    design = np.stack([x, np.ones(len(x))], axis=1)
    beta, pull = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + pull, design.T @ (y - p) - pull @ beta)
        beta = beta + np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


@lru_cache(2)
def _lexicon(weights: tuple, exceptions: frozenset) -> Lexicon:
    return Lexicon(dict(weights), set(exceptions))


def score_texts(docs: DataFrame, lexicon: Lexicon, curve: tuple[float, float]) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 in place of the text; null texts count as empty."""
    weights, exceptions = tuple(lexicon.weights.items()), frozenset(lexicon.exceptions)
    slope, offset = curve

    def score(texts: pa.Array) -> pa.Array:
        own = _lexicon(weights, exceptions)
        folded = (read_text(t.as_py() or "") for t in texts)
        x = np.fromiter((density(own.total(f), f) for f in folded), float, len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))))

    score.__annotations__ = {}
    return docs.withColumn("score", F.arrow_udf(score, "double")("text")).drop("text")


def train(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, tuple[float, float]]:
    """Lexicon and curve from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``).

    Documents with missing or conflicting labels are left out.
    """
    votes = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    votes = votes.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("high")).where("toxic = high").drop("high")
    # At most TRAINING_DOCS ids of 12 bytes.
    votes = F.broadcast(bounded_sample(votes, TRAINING_DOCS))

    def folded(texts: pa.Array) -> pa.Array:
        return pa.array([read_text(t.as_py() or "") for t in texts], "string")

    folded.__annotations__ = {}
    known = docs.join(votes, "doc_id").select(F.arrow_udf(folded, "string")("text").alias("folded"), "toxic")
    known = store(known, "toxicity-training")
    lexicon = learn_lexicon(known)

    weights, exceptions = tuple(lexicon.weights.items()), frozenset(lexicon.exceptions)

    def measured(texts: pa.Array) -> pa.Array:
        own = _lexicon(weights, exceptions)
        return pa.array([density(own.total(t.as_py()), t.as_py()) for t in texts], "float64")

    measured.__annotations__ = {}
    points = known.select(F.arrow_udf(measured, "double")("folded").alias("x"), "toxic").toArrow()
    return lexicon, fit_curve(points.column("x").to_numpy(), points.column("toxic").to_numpy().astype(float))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(5) != 0)
    lexicon, curve = train(docs, labels)
    scored = score_texts(docs, lexicon, curve)
    return scored.select(
        "doc_id",
        F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
