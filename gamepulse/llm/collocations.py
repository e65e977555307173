"""Phrases whose words occur together more often than chance explains.

Phrases are counted in a HAT-trie: a shallow trie over word numbers whose leaves are hash
tables from the rest of a phrase to its count. A table that grows too large bursts into one
table per next word. A task that holds too many counts gives off the largest subtrees whole,
as sorted runs, and Spark merges the runs per prefix of the phrases.

A phrase cannot be more frequent than its parts. So pairs of words are counted first, and
triples only where both of their pairs are frequent. Tasks look that up in a bit table of fixed
size, which may take a rare pair for a frequent one but never the other way round; the
exact count decides in the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, release_memory, store

#: Bits per word number, so that three fit into a 64-bit integer.
WORD_BITS = 21
WORD = (1 << WORD_BITS) - 1
#: Words read at a time; together with ``VOCABULARY`` they stay below ``WORD``.
STEP, VOCABULARY = 1 << 19, 1 << 20
#: Counts that a task holds, and counts in one hash table before it bursts.
HELD, BURST = 1_500_000, 10_000
#: Counts that are given off at a time, rounded up to whole subtrees.
RUN_ROWS = 50_000
#: Size of the bit table of frequent pairs, as a power of two (16 MB).
TABLE_BITS = 27
#: Into how many parts the runs of one prefix are dealt.
PARTS = 16

RUN = "lang string, prefix string, next string, n long"


def _letters() -> bytes:
    """Lower-cases A-Z and turns every character that ends a piece into a line feed."""
    table = bytearray(range(256))
    for c in range(ord("A"), ord("Z") + 1):
        table[c] = c + 32
    for c in b".,;:!?\n\x0b\x0c\r":
        table[c] = 10
    return bytes(table)


LETTERS = _letters()
#: Stands between pieces. No word of a lower-cased text has a capital letter.
BORDER = b"A"


def tokens(text: str) -> list[bytes]:
    """The words of a text, with ``BORDER`` between its pieces and at its end."""
    return (text.encode().translate(LETTERS) + b"\n").replace(b"\n", b" " + BORDER + b" ").split()


class WordNumbers(dict):
    """Numbers words in order of appearance, from 1; the border is 0."""

    def __init__(self):
        super().__init__({BORDER: 0})
        self.names, self.hashes = [b""], np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.names.append(word)
        return number

    def hashed(self) -> np.ndarray:
        """A 64-bit hash of every word by its number."""
        new = [xxhash.xxh64_intdigest(w) for w in self.names[len(self.hashes) :]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        return self.hashes


def _cells(lang: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bit of each pair of words, given by their hashes."""
    start = np.uint64(xxhash.xxh64_intdigest(lang))
    mixed = ((left ^ start) * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)


class Trie:
    """Counts phrases of up to three words, given as their packed numbers.

    With ``totals``, a word on its own counts all phrases that start with it.
    """

    def __init__(self, totals: bool):
        self.totals = totals
        #: Hash tables by the first word number, or by the first two where the table burst.
        self.tables: dict[int, dict[int, int]] = {}
        self.burst: set[int] = set()
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        tables, burst, new = self.tables, self.burst, 0
        for phrase, n in zip(phrases.tolist(), counts.tolist()):
            head = phrase >> 2 * WORD_BITS
            if head in burst:
                head = phrase >> WORD_BITS
            table = tables.get(head)
            if table is None:
                table = tables[head] = {}
            if phrase in table:
                table[phrase] += n
            else:
                table[phrase] = n
                new += 1
                if len(table) > BURST and head <= WORD and phrase & WORD:
                    self._split(head)
        self.size += new

    def _split(self, head: int) -> None:
        self.burst.add(head)
        for phrase, n in self.tables.pop(head).items():
            self.tables.setdefault(phrase >> WORD_BITS, {})[phrase] = n

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees until at most ``keep`` counts are left, as sorted runs of whole subtrees."""
        run: dict[int, int] = {}
        for head in sorted(self.tables, key=lambda h: len(self.tables[h]), reverse=True):
            if self.size <= keep:
                break
            table = self.tables.pop(head)
            self.size -= len(table)
            run.update(table)
            if self.totals:
                run[head << 2 * WORD_BITS] = sum(table.values())
            if len(run) > RUN_ROWS:
                yield self._sorted(run)
                run = {}
        if run:
            yield self._sorted(run)

    @staticmethod
    def _sorted(run: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        phrases, counts = np.fromiter(run, np.int64, len(run)), np.fromiter(run.values(), np.int64, len(run))
        order = np.argsort(phrases)
        return phrases[order], counts[order]


def _run(lang: str, phrases: np.ndarray, counts: np.ndarray, names: list[bytes]) -> pa.RecordBatch:
    """Counted phrases as rows: all words but the last, the last (empty at the end of a piece), and the count."""
    first, second, third = ((phrases >> shift & WORD).tolist() for shift in (2 * WORD_BITS, WORD_BITS, 0))
    if any(third):
        prefix, last = [names[a] + b" " + names[b] for a, b in zip(first, second)], third
    else:
        prefix, last = [names[a] for a in first], second
    columns = [pa.array([lang] * len(counts)), pa.array(prefix, pa.string()), pa.array([names[w] for w in last], pa.string())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts)], ["lang", "prefix", "next", "n"])


def _count(frequent=None):
    """Counts phrases per language: words and pairs, or, given the bit table of frequent pairs, triples made of these.

    A word has no next one, and the row without any word counts all words of a language.
    """

    def phrases(ids: np.ndarray, n: int, lang: str, words: WordNumbers) -> np.ndarray:
        a, b = ids[:n], ids[1 : n + 1]
        if frequent is None:
            return (a << 2 * WORD_BITS | b << WORD_BITS)[a > 0]
        c, hashes, bits = ids[2 : n + 2], words.hashed(), frequent.value
        whole = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
        for left, right in ((a, b), (b, c)):
            cell = _cells(lang, hashes[left[whole]], hashes[right[whole]])
            whole = whole[bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0]
        return a[whole] << 2 * WORD_BITS | b[whole] << WORD_BITS | c[whole]

    def give_off(tries: dict[str, Trie], words: WordNumbers, keep: int) -> Iterator[pa.RecordBatch]:
        for lang, trie in tries.items():
            for phrases, counts in trie.spill(keep // len(tries)):
                yield _run(lang, phrases, counts, words.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, words, totals = {}, WordNumbers(), Counter()
        waiting: dict[str, list[bytes]] = {}

        def read(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal words
            found = waiting.pop(lang)
            if frequent is None:
                totals[lang] += len(found) - found.count(BORDER)
            for at in range(0, len(found), STEP):
                part = found[at : at + STEP + 2]
                ids = np.zeros(len(part) + 2, np.int64)
                ids[: len(part)] = np.fromiter(map(words.__getitem__, part), np.int64, len(part))
                tries.setdefault(lang, Trie(frequent is None)).add(
                    *np.unique(phrases(ids, min(STEP, len(found) - at), lang, words), return_counts=True)
                )
                if len(words) > VOCABULARY:
                    yield from give_off(tries, words, 0)
                    tries.clear()
                    words = WordNumbers()
                elif sum(trie.size for trie in tries.values()) > HELD:
                    yield from give_off(tries, words, HELD // 2)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).extend(tokens(text.as_py()))
                if len(waiting[lang]) > STEP // 2:
                    yield from read(lang)
            for lang in list(waiting):
                yield from read(lang)
            for lang, text_words in totals.items():
                yield pa.RecordBatch.from_pylist([{"lang": lang, "prefix": "", "next": "", "n": text_words}])
            totals.clear()
        yield from give_off(tries, words, 0)
        del tries, words
        release_memory()

    return count


def _merged(runs: DataFrame, least: int) -> DataFrame:
    """Runs merged per prefix, with counts of at least ``least``.

    The rows of one prefix are dealt into parts by their next word, as one word may begin very many phrases.
    """
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("next"), F.lit(PARTS))).repartition("lang", "prefix", "part")
    merged = dealt.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= least).drop("part")


def _pairs_table(pairs: DataFrame) -> np.ndarray:
    """The bit table of frequent pairs, put together by Spark; its size does not depend on their number."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [[xxhash.xxh64_intdigest(w) for w in batch.column(k).to_pylist()] for k in (1, 2)]
            left, right = (np.array(h, np.uint64) for h in hashes)
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = langs == lang
                cell = _cells(lang, left[rows], right[rows]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cell >> 3), pa.array(1 << (cell & 7))], ["at", "bit"])

    found = pairs.mapInArrow(cells, "at long, bit long").groupBy("at").agg(F.bit_or("bit").cast("short").alias("bits"))
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    filled = found.select(F.col("at").cast("int"), "bits").toArrow()
    table[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return table


def _score(a: Column, left: Column, right: Column) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down, exact for counts of up to 15 digits."""
    count = lambda c: c.cast("decimal(15,0)")
    whole = F.lit(1_000_000).cast("decimal(7,0)") * count(a) * count(a)
    return F.call_function("div", whole, count(left) * count(right))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two or three words of each language.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null is empty). Texts are lower-cased
    (A-Z) and cut at punctuation and line ends; phrases do not span such cuts. ``a`` is how often
    the phrase occurs, at least ``least`` times; ``n`` counts all words. Cut in two, its parts occur
    ``l`` and ``r`` times; of the possible cuts the one with the lowest score counts, the first
    of equal ones. A phrase is left out if at least ``covered_percent`` of its
    occurrences lie in one longer phrase. Ties in rank go to the more frequent phrase,
    then by its bytes. Any other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = store(_merged(texts.mapInArrow(_count(), RUN), least), "word-pairs")
    totals = counts.where("prefix = ''").select("lang", "n")
    words = counts.where("prefix != '' and next = ''").select("lang", F.col("prefix").alias("part"), "n")
    pairs = counts.where("next != ''")
    frequent = spark.sparkContext.broadcast(_pairs_table(pairs.select("lang", "prefix", "next")))
    triples = store(_merged(texts.mapInArrow(_count(frequent), RUN), least), "word-triples")
    frequent.unpersist()

    phrase = F.concat_ws(" ", "prefix", "next").alias("phrase")
    first, second = F.substring_index("prefix", " ", 1), F.substring_index("prefix", " ", -1)
    pairs = pairs.select("lang", phrase, "prefix", "next", F.col("n").alias("a"))
    triples = triples.select("lang", phrase, "prefix", "next", F.col("n").alias("a"))
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    at_end = cut(2, F.col("prefix"), F.col("next"))
    cuts = pairs.select("lang", "phrase", "a", at_end.alias("cut")).union(
        triples.select("lang", "phrase", "a", F.explode(F.array(cut(1, first, F.concat_ws(" ", second, "next")), at_end)))
    )
    parts = words.union(pairs.select("lang", "phrase", "a"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.withColumn("part", F.col(f"cut.{side}")).join(parts.withColumnRenamed("n", name), ["lang", "part"]).drop("part")
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut.k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("best"))

    inside = F.explode(F.array(F.col("prefix"), F.concat_ws(" ", second, "next"))).alias("phrase")
    longer = triples.select("lang", "a", inside).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    left = scored.join(longer, ["lang", "phrase"], "left").where(~covered)
    order = F.desc("best.score"), F.desc("a"), F.asc("phrase")
    # The best of each part first, as one language may have nearly all phrases.
    dealt = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for parts in (["lang", "part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).where(F.col("rank") <= top)
    ranked = dealt.drop("part")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", F.col("best.score").cast("long")
    )


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
