"""URL filters: fixed rules, then a text classifier on the words in host and path.

Host names glue words together, so names are first cut into words: a unigram model
of the words on the pages scores every possible cut, and the Viterbi path takes the
best. A multinomial naive Bayes model then weighs the words of host and path. It is
fitted on labelled URLs, if there are any. Otherwise it learns from the URLs to judge: those
with a word of ``UNWANTED`` in their host stand for the blocked class, so words that keep
their company count against a URL too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, store

#: Verdicts by host and path; a rule fits subdomains and longer paths, and the longest rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Host words that mark a URL as unwanted when the classifier is fitted without labelled URLs.
UNWANTED = """
ads adult adserver banner bet bets betting casino cheap clickbait dating escort gambling jackpot loan loans
lottery malware mature nude nudes phishing pills pirate poker porn sex slots spam torrent track tracker
tracking viagra warez xxx
""".split()

LONGEST_WORD = 24
#: Marks names and words of the host.
HOST = "host:"
NAME = re.compile(r"[^\W\d_]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for nulls and texts without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Segmenter:
    """Cuts glued words apart by the most likely sequence of known words.

    ``counts`` needs only the words that occur in the names to cut; ``total`` is the
    number of all words counted.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.total = total or sum(counts.values()) or 1
        self.score = {word: math.log(n / self.total) for word, n in counts.items()}

    def cut(self, name: str) -> tuple[str, ...]:
        # Best score and start of the last word for each prefix. A word that was never
        # seen costs more with each letter, so it loses against known words.
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                known = self.score.get(word)
                unseen = -math.log(self.total) - 2.5 * len(word)
                options.append((best[start][0] + (unseen if known is None else known), start))
            best.append(max(options))
        found, end = [], len(name)
        while end:
            start = best[end][1]
            found.append(name[start:end])
            end = start
        return tuple(reversed(found))


def word_counts(pages: DataFrame) -> DataFrame:
    """Every ``word`` in the pages' markup and text, with its count ``n``."""
    text = F.regexp_replace(F.lower(F.coalesce("html", F.lit(""))), "<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return store(counts, "page-words")


def url_names(host: Column, path: Column) -> Column:
    """The runs of letters in host and path, those of the host marked as such."""

    def names(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = (
            [HOST + n for n in NAME.findall(h.as_py())] + NAME.findall(p.as_py().lower()) for h, p in zip(hosts, paths)
        )
        return pa.array(found, pa.list_(pa.string()))

    names.__annotations__ = {}
    return F.arrow_udf(names, "array<string>")(host, path)


def _possible_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each name with every text of up to ``LONGEST_WORD`` letters in it; long names may repeat some."""

    def rows(found: set[tuple[str, str]]) -> pa.RecordBatch:
        names, words = zip(*found) if found else ((), ())
        return pa.record_batch({"name": pa.array(names, "string"), "word": pa.array(words, "string")})

    for batch in batches:
        found: set[tuple[str, str]] = set()
        for name in batch.column("name").to_pylist():
            letters = name.removeprefix(HOST)
            for start in range(len(letters)):
                ends = range(start + 1, min(start + LONGEST_WORD, len(letters)) + 1)
                found.update((name, letters[start:end]) for end in ends)
                if len(found) > 50_000:
                    yield rows(found)
                    found.clear()
        yield rows(found)


def cut_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The words (``tokens``) of each distinct ``name``, given the counts of all page words in it."""
    total = counts.agg(F.sum("n")).first()[0]
    names = names.distinct()
    known = names.mapInArrow(_possible_words, "name string, word string").join(counts, "word")
    known = known.groupBy("name").agg(F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("known"))

    def cut(names: pa.Array, known: pa.Array) -> pa.Array:
        found = []
        for name, counts in zip(names.to_pylist(), known):
            mark = HOST if name.startswith(HOST) else ""
            words = Segmenter(dict(counts.as_py() or ()), total).cut(name.removeprefix(HOST))
            found.append([mark + word for word in words])
        return pa.array(found, pa.list_(pa.string()))

    cut.__annotations__ = {}
    return names.join(known, "name", "left").select("name", F.arrow_udf(cut, "array<string>")("name", "known").alias("tokens"))


def url_tokens(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """The words (``tokens``) of each URL that has any, in their order; ``urls`` has ``row`` and ``names``."""
    names = urls.select("row", F.posexplode("names").alias("at", "name"))
    # Stored, so that the adaptive skew join can split names that most URLs have.
    cuts = store(cut_names(names.select("name"), counts), "url-names")
    parts = names.join(cuts, "name").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "tokens"))).alias("parts"))
    return parts.select("row", F.flatten("parts.tokens").alias("tokens"))


def fit_weights(urls: DataFrame) -> DataFrame:
    """Naive Bayes ``weight`` of every ``token``: the log of how much likelier it is in unwanted URLs.

    ``urls`` has ``tokens`` and ``unwanted``, the class (null: left out). Both classes count as equally likely beforehand; without
    URLs of both, all weights are 0.
    """
    counts = (
        urls.where(F.col("unwanted").isNotNull())
        .select("unwanted", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good"))
    )
    counts = store(counts, "url-words")
    sums = counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    bad, good, n = (x or 0 for x in sums)
    if not bad or not good:
        return counts.select("token", F.lit(0.0).alias("weight"))
    weight = F.log((F.col("bad") + 1) / (bad + n)) - F.log((F.col("good") + 1) / (good + n))
    return counts.select("token", weight.alias("weight"))


def score_urls(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """The summed ``weights`` (``score``) of each ``row``'s ``tokens``."""
    tokens = urls.select("row", F.posexplode("tokens").alias("at", "token"))
    found = tokens.join(weights, "token").groupBy("row")
    # Added up in the order of the URL, so that equal URLs get equal scores.
    parts = found.agg(F.sort_array(F.collect_list(F.struct("at", "weight"))).alias("found"))
    return parts.select("row", F.aggregate("found.weight", F.lit(0.0), lambda a, b: a + b).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule``, ``score`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Where no rule fits, URLs with a positive score are blocked. Empty URLs score
    0 and are allowed. ``labelled`` has URLs (``url``) of known class (``unwanted``, a boolean;
    null: left out) to learn from instead of the listed host words.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    parts = store(parts.withColumn("names", url_names(F.col("host"), F.col("path"))), "url-parts")
    named, unwanted = parts.select("row", "names"), F.arrays_overlap("tokens", F.array(*(F.lit(HOST + w) for w in UNWANTED)))
    if labelled is not None:
        # Rows below zero, so that they meet none of the pages.
        row = (-1 - F.monotonically_increasing_id()).alias("row")
        known = store(labelled.select(row, "unwanted", url_names(*url_parts(F.col("url"))).alias("names")), "labelled-urls")
        named = named.union(known.select("row", "names"))
    tokens = store(url_tokens(named, word_counts(pages)), "url-tokens")
    if labelled is None:
        weights = fit_weights(tokens.withColumn("unwanted", unwanted))
    else:
        weights = fit_weights(tokens.join(known.select("row", "unwanted"), "row"))
    scores = score_urls(tokens.where(F.col("row") >= 0), weights)

    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    return (
        parts.join(scores, "row", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce("score", F.lit(0.0)).alias("score"))
        .withColumn("verdict", F.coalesce(ruled, F.when(F.col("score") > 0, "block").otherwise("allow")))
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict, fitting rule and score of every page's URL."""
    judged = judge_urls(read_table(spark, folder, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
