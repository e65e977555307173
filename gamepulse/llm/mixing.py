"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. A document is expected to appear
``target / source size`` times. Walking through the documents of a source, the
prefix sum of expected copies plus one random offset per source crosses an integer
now and then, and a document is emitted once per integer crossed. As the walk goes
from short to long documents, the words taken differ from the target by about one
long document at most.

The walk needs each document's rank within its source, which is counted in two
levels: documents fall into bins of similar size, bins are numbered through from
their row counts, and ranks within a bin come from a window over that bin alone.
Large bins are split by a hash, so no window grows with its source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import count_words, fresh, read_table, store

#: Documents that a window ranks together, on average at most.
BIN_ROWS = 200_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target`` words per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is above goes to the other sources by weight. These targets are
    ``min(most * size, level * weight)`` for one common level, which follows from
    the sources sorted by the level at which each is full.

    The windows here see one row per source.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    full = F.col("source_size") * most
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy("full_at", F.col("source").isNull(), F.col("source").cast("binary"))
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumns({"full": full, "full_at": full / F.col("weight")})
        .withColumn("level", rest / open_weight)
        # The level holds from the first source on that it leaves open.
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), True).over(whole))
        .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
        .select("source", "source_size", F.col("target").cast("double").alias("target"))
    )


def mix(docs: DataFrame, seed: int = 0, size: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and a word count in the column
    ``size``. Documents without words are taken by the same rule; they do not
    count toward a target. The same rows and seed give the same copies. Exact
    repeats of a row are interchangeable.
    """
    # Eight bins per doubling of the size.
    binned = docs.withColumn("size_bin", F.floor(F.log2(F.col(size) + 1) * 8).cast("int"))
    per_bin = binned.groupBy("source", "size_bin").agg(F.sum(size).alias("bin_size"), F.count(F.lit(1)).alias("n"))
    largest = per_bin.agg(F.max("n")).first()[0] or 0
    slices = math.ceil(largest / BIN_ROWS) or 1

    sliced = binned.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slices)).cast("int"))
    bins = sliced.groupBy("source", "size_bin", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bin_size"))
    ahead = Window.partitionBy("source").orderBy("size_bin", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")))
    plan = offsets.join(targets, offsets.source.eqNullSafe(targets.source)).select(
        offsets.source.alias("of_source"), F.col("size_bin").alias("of_bin"), F.col("slice").alias("of_slice"),
        "ahead", "source_size", "target",
    )

    within = Window.partitionBy("source", "size_bin", "slice").orderBy(size, F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    ranked = sliced.withColumn("rank", F.row_number().over(within))
    here = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size_bin") == F.col("of_bin"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    position = F.col("ahead") + F.col("rank")
    crossed = F.floor(position * expected + start) - F.floor((position - 1) * expected + start)
    return (
        ranked.join(plan, here & (F.col("slice") == F.col("of_slice")))
        .withColumn("copies", crossed.cast("int"))
        .drop("size_bin", "slice", "rank", "ahead", "of_source", "of_bin", "of_slice")
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, folder, "documents")
    # The mix reads the sizes several times, the texts once.
    sized = store(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mix(sized).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in its own columns."""
    held, size, copy = (fresh(c, docs.columns) for c in ("document", "size", "copy"))
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias(size), F.struct("*").alias(held))
    mixed = mix(sized, seed, size).where("copies > 0")
    return mixed.select(held, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy)).select(f"{held}.*")
