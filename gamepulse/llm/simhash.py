"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 h`` bits have a common variant within
``h`` bits of both. So every distinct fingerprint emits all its variants within
half the allowed distance, equal variants meet in a shuffle, and what meets is
verified and linked. A variant has at most 65 fingerprints within one bit, which
bounds every group; copies share one fingerprint and take part once.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import fresh, read_table, store
from .components import connected_components

_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    cuts = np.arange(0, len(hashes), 255)  # a byte lane holds up to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(k) for k in np.flatnonzero(2 * counts > len(hashes)))


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over word shingles; 0 for null and wordless texts.

    A-Z are lower-cased, words split at ASCII white space, and every shingle is
    hashed with XXH64 (seed 42), repeats included. Texts with fewer words than a
    shingle are one shingle.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    if len(found) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    windows = map(b" ".join, zip(*(found[i:] for i in range(shingle))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, windows, repeat(42)), np.uint64, len(found) - shingle + 1
    )
    return _majority_bits(hashes)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed long with the same bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), shingle) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return hashed(text.cast("binary"))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints within ``max_bits`` (an even number) that connect all such pairs.

    The fingerprints that share a variant are all within ``max_bits`` of each
    other; each is linked to the smallest of them, which connects the same
    documents as all pairs would.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long") for m in flips))
    variants = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    met = variants.withColumn("first", F.min("fingerprint").over(Window.partitionBy("variant")))
    return (
        met.where("fingerprint > first")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= max_bits)
        .select(F.col("fingerprint").alias("a"), F.col("first").alias("b"))
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) with ``fingerprint``, ``component`` and ``component_id`` in place of the text.

    ``component`` is the smallest fingerprint of the group (as a signed long),
    ``component_id`` the smallest ``doc_id`` that chains of links reach,
    itself included; it is null only if all ids of a group are null.
    """
    hashed = docs.withColumn("fingerprint", fingerprints(F.col("text"), shingle)).drop("text")
    hashed = store(hashed, "fingerprints")
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "component").select("fingerprint", "component", "component_id")
    return hashed.join(named, "fingerprint")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, the fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Documents without an id come last; equal ids are told apart by a digest of
    id and text, and exact repeats of a row count once. All columns pass through.
    """
    digest = fresh("row_digest", docs.columns)
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keyed = docs.withColumn(digest, F.md5(F.concat_ws("\n", id_text, "text")))
    groups = near_duplicate_groups(
        keyed.select("doc_id", "text", F.col(digest).alias("digest")), shingle, max_bits
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    chosen = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.digest").alias(digest))
    return keyed.join(chosen, digest, "left_semi").dropDuplicates([digest]).drop(digest)
