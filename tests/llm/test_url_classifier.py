"""URL words and weights against plain versions, and held-out URLs without any listed word."""

import itertools
import math
import random

from pyspark.sql import functions as F

from gamepulse.llm import urls


def test_best_cut_of_all_cuts():
    counts = {"a": 9, "ab": 30, "b": 4, "ba": 12, "abba": 2, "bab": 7, "c": 1}
    cutter, total = urls.Segmenter(counts), sum(counts.values())

    def score(words):
        return sum(math.log(counts[w] / total) if w in counts else -math.log(total) - 2.5 * len(w) for w in words)

    for name in map("".join, itertools.product("abc", repeat=6)):
        cuts = []
        for marks in itertools.product((False, True), repeat=len(name) - 1):
            ends = [i + 1 for i, m in enumerate(marks) if m]
            cuts.append([name[i:j] for i, j in zip([0, *ends], [*ends, len(name)])])
        assert math.isclose(score(cutter.cut(name)), max(map(score, cuts)))


def test_weights_of_counted_words(spark):
    rows = [(True, ["x", "y", "x"]), (True, ["x"]), (False, ["y", "z"]), (False, []), (None, ["x", "q"])]
    got = {r.token: r.weight for r in urls.fit_weights(spark.createDataFrame(rows, "unwanted boolean, tokens array<string>")).collect()}
    # Bad: x 3, y 1; good: y 1, z 1; three words in all.
    want = {"x": (4 / 7) / (1 / 5), "y": (2 / 7) / (2 / 5), "z": (1 / 7) / (2 / 5)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[w], math.log(ratio)) for w, ratio in want.items())


def test_labelled_urls_teach_words_that_no_list_has(spark):
    # Made up: each host glues two words of its class; held-out hosts pair them anew.
    bad, good = ("lucky", "spin", "bonus", "instant", "payout", "miracle"), ("river", "school", "museum", "garden", "library", "council")
    random.seed(3)
    hosts = [(f"http://{a}{b}.org/{k}", cls) for cls, words in ((True, bad), (False, good)) for k, (a, b) in enumerate(itertools.permutations(words, 2))]
    random.shuffle(hosts)
    known, held_out = hosts[:40], hosts[40:]
    text = " ".join(bad + good) + " org"
    pages = [(i, url, text) for i, (url, _) in enumerate(held_out)] + [(-1, None, None), (-2, "http://", text)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    labelled = spark.createDataFrame([*known, (None, True), ("http://river.org/", None)], "url string, unwanted boolean")

    blocked = lambda judged: {r.page_id for r in judged.where("verdict = 'block'").collect()}
    assert blocked(urls.judge_urls(pages)) == set()
    assert blocked(urls.judge_urls(pages, labelled=labelled)) == {i for i, (_, cls) in enumerate(held_out) if cls}
    assert urls.judge_urls(pages, labelled=labelled.where(F.lit(False))).where("verdict = 'block'").isEmpty()
