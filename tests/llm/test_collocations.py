"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gamepulse.llm import collocations
from stored_tables import data_dir

# Made up for the test: nulls, repeats, cuts by punctuation and line ends, ties, very frequent words.
ODD = [
    (None, "New York city. New York city! new york city"),
    ("en", None),
    ("en", ""),
    ("en", " , . "),
    ("en", "to be or not to be, to be\nor not\x0bto be\ror not "),
    ("en", "to be or not to be, to be\nor not\x0bto be\ror not "),
    ("en", "a " * 300),
    ("en", "x y z x y z x\ty z; x y"),
    ("fr", "Été chaud Été chaud Été froid"),
]


def brute_force(rows, least, top, covered_percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {
            part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= covered_percent * count[part]
        }
        scored = []
        for phrase, a in frequent.items():
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in covered:
                text = " ".join(phrase)
                scored.append((-score, -a, text.encode(), text, a, count[phrase[:k]], count[phrase[k:]], totals[lang], score))
        found += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("held,burst", [(1_500_000, 10_000), (40, 3)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, held, burst):
    # Small limits make the hash tables burst and the tasks give off subtrees early.
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "BURST", burst)
    odd = spark.createDataFrame(ODD, "lang string, text string").withColumn("N", F.lit(1))
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for docs, least, top in ((odd, 2, 50), (stored, 10, 100), (odd.limit(0), 2, 5)):
        rows = [tuple(r) for r in docs.select("lang", "text").collect()]
        found = collocations.collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, least, top, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012_345, 234_567_890_123_456, 345_678_901_234_567
    counts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = counts.select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).first()[0]
    assert score == 1_000_000 * a * a // (left * right)
