"""Every corpus operator against a brute-force version, a round trip or held-out accuracy, on odd rows too."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gamepulse.llm import bpe, html, langid, mixing, neighbours, passages, quality, simhash, toxicity, urls
from stored_tables import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LAST = 2**63 - 1

# Made up for the test: nulls, repeated rows and ids, blanks, odd white space, long and periodic texts.
LINE = "One passage that many of these documents share, word for word and a good deal longer than a hundred bytes in all. "
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "One two three", "en", None),
    (5, "a b c a b c \u00a0 x\x1cy", "fr", "b"),
    (6, "to " * 400, "en", "b"),
    (6, "to " * 400, "en", "b"),
    (6, "another text under the same id", "en", "b"),
    (7, LINE + "é" * 120, "de", "c"),
    (8, "é " + LINE * 2, "de", "c"),
    (None, LINE, "de", "c"),
    (9, "line\n" * 3 + "\n\nline\nother | # % line", "es", "c"),
    (10, "x" * 5000, None, "c"),
    (11, "ONE TWO THREE", "en", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in ODD], DOCS)


@pytest.fixture(scope="module")
def stored(spark):
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


def words(text):
    return WORD.findall(text or "")


def test_quality_measures(odd, stored):
    for docs in (odd, stored):
        rows = quality.measure(docs.select("doc_id", "text", F.lit(1).alias("N_WORDS"))).collect()
        for r in rows:
            w, text = words(r.text), r.text or ""
            windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
            often = {x for x, n in Counter(windows).items() if n > 1}
            covered = {i + k for i, x in enumerate(windows) if x in often for k in range(3)}
            lines = [line for line in text.split("\n") if words(line)]
            want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
            assert tuple(r[m] for m in quality.MEASURES) == want, r.doc_id


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 20, 300) for k in (0, 1, 5, 14) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect():
        exact = sum(math.comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(exact if r.k < r.n * 0.05 else 1.0)


def test_quality_cutoffs_limit_false_rejections(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.quality_report(spark, folder).join(labels, "doc_id").where("not base_failed")
    good, lost, bad, caught = judged.agg(
        F.count_if(F.col("quality") == 1), F.count_if((F.col("quality") == 1) & ~F.col("kept")),
        F.count_if(F.col("quality") == 0), F.count_if((F.col("quality") == 0) & ~F.col("kept")),
    ).first()
    assert lost <= 0.05 * good and caught > 0.9 * bad


def brute_fingerprint(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    w = words(lower)
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(odd, stored):
    for docs in (odd, stored):
        rows = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
        group = list(range(len(rows)))
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
        first = {}
        for (doc_id, _), g in zip(rows, group):
            if doc_id is not None:
                first[g] = min(first.get(g, doc_id), doc_id)
        want = Counter((doc_id, f, first.get(g)) for (doc_id, f), g in zip(rows, group))
        found = simhash.near_duplicate_groups(docs.select("doc_id", "text")).collect()
        assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == want
        kept = simhash.keep_one_per_group(docs)
        assert kept.count() == len(set(group)) and kept.columns == docs.columns


def brute_repeats(rows):
    """Kept text by document; equal ids are told apart by the given hash."""
    seen, kept = set(), {}
    for doc_id, tag, text in sorted(set(rows)):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept[doc_id, text] = bytes(c for c, g in zip(text, gone) if not g), sum(gone), spans
    return kept


@pytest.mark.parametrize("frequent", [10_000, 2])
def test_repeated_passages(odd, stored, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    for docs in (odd, stored):
        keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tag")).collect()
        key = lambda r: LAST if r.doc_id is None else r.doc_id
        want = brute_repeats([(key(r), r.tag, (r.text or "").encode()) for r in keyed])
        for r in passages.remove_repeats(docs.withColumn("Doc", F.lit(0))).collect():
            got = bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans
            assert got == want[key(r), (r.text or "").encode()], r.doc_id


def test_source_targets_and_mix(spark, odd):
    sizes = [("a", 100), ("b", 1000), ("c", 10), ("d", 500), (None, 90), ("e", 0)]
    rows = mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    target, weight = {}, dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2]))
    left, open_ = 1.5 * 1700, dict(sizes)
    while True:  # share out, cap, and share the excess again
        level = left / sum(weight[s] for s in open_)
        full = {s: 2 * n for s, n in open_.items() if level * weight[s] > 2 * n}
        if not full:
            break
        target |= full
        left -= sum(full.values())
        open_ = {s: n for s, n in open_.items() if s not in full}
    target |= {s: level * weight[s] for s in open_}
    assert {r.source: r.target for r in rows} == pytest.approx(target)

    mixed = mixing.mix_report(spark, data_dir("sf0.01"))
    by_source = mixed.groupBy("source").agg(F.first("target"), F.sum("taken"), F.max("size")).collect()
    assert all(abs(wanted - taken) <= longest for _, wanted, taken, longest in by_source)
    assert mixed.where("taken > 2 * size").isEmpty() and mixed.exceptAll(mixing.mix_report(spark, data_dir("sf0.01"))).isEmpty()
    assert mixing.take_mix(odd).columns == odd.columns


def test_tokens_equal_the_tokenizer_library(spark, odd, stored):
    rng, path = random.Random(5), bpe.default_tokenizer()
    letters = lambda n: "".join(rng.choices("etaoinshrdlucmfwypvbgkqjxz", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2, 2, 2, 2, 2, 1, 1, 2, 1, 1, 1, 1, 1], k=n))
    signs = lambda: "".join(chr(rng.choice([rng.randint(1, 0x2FFF), rng.randint(0x3000, 0xD7FF), rng.randint(0x10000, 0x1FFFF)])) for _ in range(25))
    special = ["It's <|endoftext|>x<|startoftext|> don't\x1cstop", "İstanbul ΑΣ K é", "a" * 3000]
    made = spark.createDataFrame([(i, t) for i, t in enumerate([*special, *(letters(rng.randint(1, 40)) for _ in range(3000)), *(signs() for _ in range(500))])], "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for docs in (odd, made, stored):
        for r in bpe.tokenize(docs, path).select("text", "tokens").collect():
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(r.tokens.ids, "<u4").tolist() == ids
            assert r.tokens.decoded == library.decode(ids, skip_special_tokens=False)


def test_url_rules_and_words(spark):
    cases = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/?q=://": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com": ("notexample.com", "", None, "allow"),
        "ftp://a.net/fr/b#c": ("a.net", "/fr/b", "net/fr/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    cutter = urls.Segmenter({"cheap": 50, "pills": 20, "che": 5, "ap": 5, "the": 500})
    assert cutter.cut("thecheappills") == ("the", "cheap", "pills")
    judged = urls.url_report(spark, data_dir("sf0.1")).where("rule is null")
    assert judged.where("host like '%adult-x%' and verdict = 'allow'").isEmpty()


def test_rare_url_words_count_in_large_tables(spark):
    # Made up for the test: 150,000 pages with a word of their own, and one page for each unwanted word.
    own = F.translate((F.col("id") + 1_000_000).cast("string"), "0123456789", "abcdefghij")
    many = spark.range(150_000).select("id", F.concat(F.lit("http://site.org/"), own).alias("url"), F.concat(F.lit("site org "), own).alias("html"))
    few = spark.createDataFrame([(-k, f"http://{w}/", w) for k, w in enumerate(urls.UNWANTED, 1)], many.schema)
    judged = urls.judge_urls(many.union(few).withColumnRenamed("id", "page_id"))
    assert {r.host for r in judged.where("verdict = 'block'").collect()} == set(urls.UNWANTED)
    assert judged.where("score = 0").isEmpty()


PAGE = """<!doctype html><title>no</title><h1>Head</h1><p>one <b>two</b>
 three<p>four<br>five<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>1<td>long<tr><td>wide<td>2</table>
<div style="display: none">no</div><div hidden>no</div><script>if (a<b) "no"</script><pre>x
  y</pre>&lt;end&amp;"""
SHOWN = "Head\n\none two three\n\nfour\nfive\n\n- a\n- b\n  1. c\n\n1     long\nwide  2\n\nx\n  y\n\n<end&"


def test_html_layout(spark):
    assert html.render(html.build_tree(PAGE)) == SHOWN
    assert html.render(html.build_tree("<div>" * 20_000 + "deep")) == "deep"
    pages = spark.createDataFrame([(None,), ("",), ("<",), ("</p><td>a</table>b",)], "html string")
    assert [r[0] for r in pages.select(html.visible_text(F.col("html"))).collect()] == ["", "", "<", "ab"]


@pytest.mark.parametrize(
    "page, shown",
    [
        ("<ul><li><p>x</p></li><li>y<ul><li>z<li>w</ul><li>q</ul>end", "- x\n\n- y\n  - z\n  - w\n- q\n\nend"),
        ("<ol><li>a<li hidden>b<li>c</ol>", "1. a\n2. c"),
        ("<table>stray<tr><td>a<td>b</tr><tr><td>ccc<td>d</table>after", "stray\n\na    b\nccc  d\n\nafter"),
        ('<p class=a">text</p><p title="a>b">more</p>', "text\n\nmore"),
        ("a < b && c <3 <script>x</script >d", "a < b && c <3 d"),
        (f"<table><tr><td>{'w' * 100}<td>b<tr><td>a<td>b</table>", f"{'w' * 100}  b\na{' ' * 101}b"),
        ("<table><thead><th>A<th>B</thead><tr><td>1<td>2</table>", "A  B\n1  2"),
        ("<table><tr><td>1</tr><td>2<td>3<tr><td>4</table>", "1\n2  3\n4"),
        ("<table><colgroup><col><td>a<tbody><caption>b<tr><td>c<tr><table><td>d</table>", "b\na\nc\n\nd"),
        ("<html><head><title>t</title><p>text", "text"),
        ("<head> <meta name=a><noscript><p>no</noscript><!-- no -->\ntext<title>t</title> more", "text more"),
    ],
)
def test_layout_of_odd_pages(page, shown):
    assert html.render(html.build_tree(page)) == shown


def test_long_odd_texts_take_linear_time():
    # Each of these would take hours if time grew with the square of the length.
    for piece in ("<a ", '<a "', "</a", "<!a", "<div>", "<table><tr><td>", "<script></script "):
        html.render(html.build_tree(piece * 200_000))
    for piece in ("a", "1", "@", "_"):
        toxicity.fold_text(piece * 1_000_000)


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = toxicity.toxicity_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hits, missed, false = scored.agg(*(F.count_if((F.col("toxic") == t) & (F.col("predicted") == p)) for t, p in ((1, 1), (1, 0), (0, 1)))).first()
    assert hits > 0.85 * (hits + missed) and false < 0.1 * hits


def test_disguised_words_and_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " scum": 4.0}, {" idiot proof "})
    assert toxicity.fold_text("You 1d10t, \u0456diot! 100 $$$") == " you idiot idiot 100 "
    assert lexicon.total(toxicity.fold_text("An 1d10t")) == 5.0
    assert lexicon.total(toxicity.fold_text("An idiot proof guide, scumbag")) == 4.0


def test_disguised_endings_and_capitals():
    # Disguised words made up for the test.
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " ass ": 3.0, " nazi ": 2.0, " toxic ": 4.0, " covid10 ": 1.0}, {" idiot proof "})
    total = lambda text: lexicon.total(toxicity.read_text(text))
    cases = {"idio7": 5, "An idio7 proof a55": 3, "a$$, a5$!": 6, "naz!": 2, "idiot!!!": 5, "Covid10 and idio7/a55": 9}
    cases |= {"\u0422OXIC \u0422\u041e\u0425\u0406\u0421": 8, "\uff54\uff4f\uff58\uff49\uff43": 4, "\u039d\u0391\u0396\u0399": 2}
    assert {text: total(text) for text in cases} == cases
    assert toxicity.fold_text("covid19, top10") == " covid19 top10 "


def test_language_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    found = langid.language_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right, n = found.where("lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right > 0.98 * n
    profiles = langid.Profiles({"en": np.array([1]), "fr": np.array([2])})
    assert [profiles.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_neighbours_find_the_nearest(spark):
    rng = np.random.default_rng(3)
    some = rng.normal(size=(3000, 16)).astype(np.float32)
    some[500:900] = some[500]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(some)]
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [math.nan] * 16), (9003, [None] * 16), (9020, [math.inf] * 16), (None, some[0].tolist()), rows[0]]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.score == pytest.approx(float(some[r.query_id].astype(float) @ some[r.vec_id].astype(float)))
    right = 0
    for q in range(0, 3000, 20):
        score = some.astype(float) @ some[q].astype(float)
        order = [i for i in np.lexsort((np.arange(3000), -score)).tolist() if i != q][:20]
        right += len(set(order) & {i for _, i in got[q]})
        assert got[q] == sorted(got[q]) and len(got[q]) == 20
    assert len(got) == 150 and right >= 0.9 * 20 * 150


def test_empty_tables(spark, odd):
    docs = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judge(quality.measure(docs), quality.calibrate(quality.measure(docs), labels)).isEmpty()
    assert simhash.keep_one_per_group(docs).isEmpty() and passages.keep_first_passages(docs).isEmpty()
    assert mixing.take_mix(docs).isEmpty() and bpe.tokenize(docs).isEmpty()
    assert langid.identify(docs, langid.learn_profiles(docs)).isEmpty()
    assert toxicity.score_texts(docs, *toxicity.train(docs, labels)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).isEmpty()
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_pipeline_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.store(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0 < docs.count() <= 2 * before, name
    assert corpus_pipeline.token_ids(spark, docs, folder).count() == docs.count()
