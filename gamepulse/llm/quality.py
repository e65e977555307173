"""Quality rules whose cutoffs come with a guarantee on falsely rejected documents.

Every document gets a *severity*: the worst of four rule measures, each on one
scale (symbols per word, share of repeated lines, share of words in repeated
three-word windows, mean word length over 20). A document is rejected when its
severity exceeds the cutoff of its stratum (its language).

Cutoffs are chosen on labelled documents. Within a stratum the candidates are
tested from the most lenient to the strictest; the test of a cutoff is the exact
binomial tail: how likely would so few good documents be rejected if the true
share of false rejections were above ``risk``? Testing stops at the first
cutoff that fails, which needs no correction within a stratum; across strata
the error probability is divided by their number (Bonferroni). Of the cutoffs
that passed, the one that best separates bad from good documents is used, the
more lenient on ties. A stratum with too few labels gets no cutoff and rejects
nothing. So with probability ``1 - error`` no stratum falsely rejects more than
``risk`` of its good documents.

Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SEPARATORS, fresh, let, read_table, store, words

#: Candidate cutoffs of the severity, most lenient first.
CUTOFFS = [2.0, 1.5, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(w: Column) -> Column:
    """Words lying in three-word windows that occur at least twice.

    Windows are compared by a 64-bit hash within one document. Documents
    without a repeated window (most) need no sort.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def starts(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(twice, lambda x: x["k"]))

        return let(let(placed, starts), covered)

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        )

    many = let(
        windows(w),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(F.lit(0).cast("long")),
    )
    return F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(many)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the rule measures as columns added at the end.

    Null texts count as empty and measure 0 everywhere. Existing columns named
    like a measure are replaced.

    * ``n_words``, ``word_chars``: words and the code points in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one
    * ``n_repeat_words``: words in three-word windows found at least twice
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != "")
    per_text = let(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    per_line = let(
        lines,
        lambda a: F.struct(
            F.size(a).cast("long").alias("n_lines"),
            (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        ),
    )
    held, held_lines = fresh("measured", docs.columns), fresh("measured_lines", docs.columns)
    out = docs.withColumns(
        {
            held: per_text,
            "n_symbols": F.char_length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long"),
            held_lines: per_line,
        }
    )
    return out.withColumns(
        {name: F.col(held)[name] for name in ("n_words", "word_chars", "n_repeat_words")}
        | {name: F.col(held_lines)[name] for name in ("n_lines", "n_dup_lines")}
    ).drop(held, held_lines)


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def severity() -> Column:
    """The worst rule measure of a measured document; 0 without words."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return F.greatest(
        F.col("n_symbols") / n,
        F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        F.col("n_repeat_words") / n,
        F.col("word_chars") / n / 20,
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n``) for a binomial share ``p``, summed exactly in log space.

    Counts at or above the mean return 1: they never pass a test.
    """
    odds = F.lit(p / (1 - p))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("term"), (n * F.log(F.lit(1 - p))).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(F.aggregate(steps, start, add, lambda a: a["total"])))


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """One row per stratum with a certified cutoff: ``stratum, cutoff, n_good, false_rejections``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with nulls
    and documents with conflicting labels are left out. Documents that fail the
    fixed rules take no part.
    """
    votes = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .select("doc_id", (F.col("low") == 1).alias("good"))
    )
    # Rung: how many of the cutoffs, most lenient first, do not reject the document.
    rung = sum((severity() <= c).cast("int") for c in CUTOFFS)
    graded = (
        measured.where(~base_failed())
        .select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), rung.alias("rung"))
        .join(votes, "doc_id")
        .groupBy("stratum", "rung")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # One row per stratum from here on; each is expanded to its few candidate cutoffs.
    tallies = graded.groupBy("stratum").agg(
        F.sum("good").alias("n_good"),
        F.sum("bad").alias("n_bad"),
        F.collect_list(F.struct("rung", "good", "bad")).alias("rungs"),
    )
    below = lambda field: F.aggregate(
        F.filter("rungs", lambda r: r["rung"] <= F.col("step")),
        F.lit(0).cast("long"),
        lambda total, r: total + r[field],
    )
    order = Window.partitionBy("stratum").orderBy("step")
    tests = (
        tallies.withColumn("n_strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
        .select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("step", "cutoff"))
        .withColumns({"false_rejections": below("good"), "caught": below("bad")})
        .withColumn("passes", binomial_tail(F.col("false_rejections"), F.col("n_good"), risk) <= F.lit(error) / F.col("n_strata"))
        .withColumn("certified", F.min("passes").over(order))
        .where("certified")
    )
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("false_rejections") / F.col("n_good")
    best = F.max_by(F.struct("cutoff", "n_good", "false_rejections"), F.struct(gain, F.col("cutoff")))
    return tests.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured documents with ``base_failed`` and ``kept``.

    The cutoffs are broadcast: a stratum needs dozens of labelled documents to
    get one, so they are far fewer than the labels.
    """
    own = fresh("cutoff", measured.columns)
    key = fresh("stratum", measured.columns)
    named = cutoffs.select(F.col("stratum").alias(key), F.col("cutoff").alias(own))
    return (
        measured.join(F.broadcast(named), F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col(key), "left")
        .withColumns(
            {
                "base_failed": base_failed(),
                "kept": ~base_failed() & (severity() <= F.coalesce(F.col(own), F.lit(float("inf")))),
            }
        )
        .drop(own, key)
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = store(measure(docs).drop("text"), "quality-measures")
    cutoffs = calibrate(measured, read_table(spark, folder, "labels"))
    return judge(measured, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with exactly their own columns.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns pass through.
    """
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "lang", "text")
    # Measuring costs far more than writing, so texts are measured once and stored with their measures.
    measured = store(measure(whole).drop("text").where(~base_failed()), "quality-measures")
    return judge(measured, calibrate(measured, labels)).where("kept").select("document.*")
