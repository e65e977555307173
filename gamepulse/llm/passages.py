"""Removal of passages that repeat anywhere in the corpus, byte for byte.

A byte is removed if it lies in a ``WIDTH``-byte string that also starts earlier:
in a document with a smaller id, or earlier in the same document. The steps:

1. Every ``WIDTH``-byte window is keyed by the smallest hash among its
   ``GRAM``-byte grams. Equal windows have equal keys, and neighbouring windows
   mostly share theirs, so a document becomes a few *runs* of windows per kilobyte.
   Runs are shuffled by key as a digest, without their text. Of runs with equal
   digests, all but the earliest repeat as a whole.
2. Only where one key has runs of different text are the texts themselves brought
   together. Their windows are grouped like the suffixes of a suffix array, by
   bucket-pointer refinement: buckets of equal 8-byte grams are refined by sorting
   on the bucket ids found at a later offset, so each pass reuses the ids of the last
   and doubles the compared length, until the windows of one bucket agree in all
   their bytes. The earliest window of a bucket stays.
3. Keys that occur very often (a passage found in a large share of all documents)
   take another exact way: each map batch drops what repeats within it, and only
   128-bit digests of the windows left are shuffled, by digest. So no task receives
   more than one row per batch for a window, however common it is.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fresh, read_table, release_memory, store

WIDTH, GRAM = 100, 32
#: Text bytes handled at once; arrays of eight bytes per text byte stay in the processor's cache.
PIECE = 1 << 18
#: Runs, and bytes of run text, that one reduce group receives on average.
GROUP_RUNS, GROUP_BYTES = 120_000, 2_500_000
#: Runs of one key beyond which the key counts as very frequent, and the most such keys.
FREQUENT, MOST_FREQUENT = 10_000, 10_000_000

#: A run of ``n`` windows, the first at ``start``. ``check`` is a hash of its text whose lowest
#: bit tells whether the run may repeat within itself. For digests of single windows ``n`` is 0,
#: and key and check hold the digest; for spans known to repeat ``n`` is -length.
RUN = np.dtype([("key", "u8"), ("check", "u8"), ("doc", "i8"), ("tag", "i8"), ("start", "i8"), ("n", "i8")])
PACKED = "bucket long, packed binary, size long"
SPANS = "doc long, tag long, start long, stop long, key long"

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on, built by doubling."""
    h, width = _BYTE[data], 1
    for mix in _MIX:
        h = h[:-width] * mix + h[width:]
        h ^= h >> np.uint64(31)
        width *= 2
    return h


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values, by doubling."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def _window_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``WIDTH`` bytes the smallest hash of its grams; and the keys whose gram recurs at once."""
    grams, per_window = _gram_hashes(data), WIDTH - GRAM + 1
    keys = _slide(grams, per_window, np.minimum)
    padded = np.zeros(len(keys) + 2 * (per_window - 1), np.uint64)
    padded[per_window - 1 : per_window - 1 + len(keys)] = keys
    smallest = grams[grams == _slide(padded, per_window, np.maximum)]
    return keys, smallest[1:][smallest[1:] == smallest[:-1]]


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, first window, number of windows and possible self-repetition of each run, for texts that lie one after the other."""
    for at in range(0, len(data) - WIDTH + 1, PIECE):
        keys, recurring = _window_keys(data[at : at + PIECE + WIDTH - 1])
        # A window is cut short by the next text's start if one lies within it.
        ends = offsets[1:-1]
        ends = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(keys) + WIDTH - 1)] - at
        whole = np.zeros(len(keys) + WIDTH, np.int32)
        np.add.at(whole, np.maximum(ends - WIDTH + 1, 0), 1)
        np.add.at(whole, np.minimum(ends, len(keys)), -1)
        valid = np.cumsum(whole[: len(keys)]) == 0
        new = valid.copy()
        new[1:] &= (keys[1:] != keys[:-1]) | ~valid[:-1]
        first = np.flatnonzero(new)
        stop = valid.copy()
        stop[:-1] &= new[1:] | ~valid[1:]
        yield keys[first], first + at, np.flatnonzero(stop) - first + 1, np.isin(keys[first], recurring)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array, nulls as empty, and where each value starts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs per key for keys that a task meets repeatedly, and under a null key all its runs."""
    found = [keys for batch in batches for keys, *_ in _runs(*_buffers(batch.column("body")))]
    keys, n = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
    often = n >= 4
    yield pa.record_batch(
        {"key": pa.array([None, *keys[often].view(np.int64).tolist()], "int64"), "n": pa.array([int(n.sum()), *n[often].tolist()], "int64")}
    )


def _pack(groups: np.ndarray, parts: Iterator[object]) -> pa.RecordBatch:
    """One compressed row per reduce group."""
    raw = [pickle.dumps(part, 5) for part in parts]
    return pa.record_batch(
        {
            "bucket": pa.array(groups, "int64"),
            "packed": pa.array([pa.compress(r, "zstd", asbytes=True) for r in raw], "binary"),
            "size": pa.array([len(r) for r in raw], "int64"),
        }
    )


def _unpack(group: pa.Table) -> Iterator[object]:
    for packed, size in zip(group.column("packed"), group.column("size")):
        yield pickle.loads(pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True))


def _by_group(keys: np.ndarray, groups: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The reduce groups that the keys fall into, and the positions of each group's keys."""
    group = ((keys * _MIX[0]) >> np.uint64(16)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
    return np.array([group[part[0]] for part in parts], np.int64), parts


def _repeats_within(runs: np.ndarray, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Very frequent runs of one batch, earliest document first: what repeats, and the digests of all other windows.

    Yields the run, an offset in it, and either a number of windows that repeat
    or the digest of one that is new.
    """
    texts, windows = set(), set()
    for i, (start, n) in enumerate(zip(at.tolist(), runs["n"].tolist())):
        text = data[start : start + n + WIDTH - 1].tobytes()
        if text in texts:
            yield i, 0, n, None
            continue
        texts.add(text)
        for k in range(n):
            digest = hashlib.blake2b(text[k : k + WIDTH], digest_size=16).digest()
            if digest in windows:
                yield i, k, 1, None
            else:
                windows.add(digest)
                yield i, k, 1, digest


def _send_runs(frequent: np.ndarray, groups: int):
    """A map over batches of documents that sends their runs to the reduce groups."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.Table.from_batches([batch]).sort_by([("doc", "ascending"), ("tag", "ascending")])
            docs, tags = (batch.column(c).to_numpy() for c in ("doc", "tag"))
            data, offsets = _buffers(batch.column("body").combine_chunks())
            out = [np.empty(0, RUN)]
            for keys, first, n, recurs in _runs(data, offsets):
                row = np.searchsorted(offsets, first, "right") - 1
                runs = np.zeros(len(keys), RUN)
                runs["key"], runs["start"], runs["n"] = keys, first - offsets[row], n
                runs["doc"], runs["tag"] = docs[row], tags[row]
                often = np.isin(keys, frequent) if len(frequent) else np.zeros(len(keys), bool)
                if often.any():
                    out.append(_digested(runs[often], data, first[often]))
                    runs, first, n, recurs = (x[~often] for x in (runs, first, n, recurs))
                view = memoryview(data)
                texts = (view[a : a + k + WIDTH - 1] for a, k in zip(first.tolist(), n.tolist()))
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(runs))
                runs["check"] = hashes & ~np.uint64(1) | recurs
                out.append(runs)
            runs = np.concatenate(out)
            ids, parts = _by_group(runs["key"], groups)
            # The reduce group already tells keys apart, so half a key does within it.
            runs["key"][runs["n"] > 0] >>= np.uint64(32)
            yield _pack(ids, ({c: np.ascontiguousarray(runs[c][part]) for c in RUN.names} for part in parts))
        release_memory()

    return send


def _digested(runs: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Very frequent runs as digests of their windows, and as spans where this batch has them already."""
    found = list(_repeats_within(runs, data, at))
    sent = runs[[i for i, *_ in found]]
    sent["start"] += [k for _, k, _, _ in found]
    sent["n"] = [0 if digest else -(n + WIDTH - 1) for _, _, n, digest in found]
    new = sent["n"] == 0
    halves = np.frombuffer(b"".join(digest for *_, digest in found if digest), np.uint64).reshape(-1, 2)
    sent["key"][new], sent["check"][new] = halves[:, 0], halves[:, 1]
    # Spans may go to any group; spread them.
    sent["key"][~new] = (sent["doc"][~new] + sent["start"][~new]).view(np.uint64)
    return sent


def _spans(runs: np.ndarray, lengths: np.ndarray, keys: np.ndarray | None = None) -> pa.Table:
    key = pa.nulls(len(runs), "int64") if keys is None else pa.array(keys.view(np.int64))
    return pa.table(
        {"doc": runs["doc"], "tag": runs["tag"], "start": runs["start"], "stop": runs["start"] + lengths, "key": key}
    )


def _compare_runs(group: pa.Table) -> pa.Table:
    """Spans that repeat as a whole (without a key), and with their key the runs whose texts must be compared."""
    parts = list(_unpack(group))
    runs = np.zeros(sum(len(part["key"]) for part in parts), RUN)
    for c in RUN.names:
        runs[c] = np.concatenate([part[c] for part in parts])
    known = runs[runs["n"] < 0]
    runs = runs[runs["n"] >= 0]
    runs = runs[np.lexsort((runs["start"], runs["tag"], runs["doc"], runs["check"], runs["key"], runs["n"] == 0))]
    again = np.zeros(len(runs), bool)
    again[1:] = np.all([runs[c][1:] == runs[c][:-1] for c in ("key", "check", "n")], axis=0)
    later, runs = runs[again], runs[~again]
    runs = runs[runs["n"] > 0]
    _, key, size = np.unique(runs["key"], return_inverse=True, return_counts=True)
    unclear = runs[(size[key] > 1) | (runs["check"] & np.uint64(1) == 1)]
    bucket = np.uint64(group.column("bucket")[0].as_py())
    return pa.concat_tables(
        [
            _spans(known, -known["n"]),
            _spans(later, np.maximum(later["n"], 1) + WIDTH - 1),
            _spans(unclear, unclear["n"] + WIDTH - 1, unclear["key"] | bucket << np.uint64(32)),
        ]
    )


def _send_texts(groups: int):
    """A map over documents with requested runs that sends the run texts to the reduce groups."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted").combine_chunks() if isinstance(batch, pa.Table) else batch.column("wanted")
            runs = wanted.flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            start, stop, key = (runs.field(c).to_numpy() for c in ("start", "stop", "key"))
            docs, tags = (batch.column(c).to_numpy()[row] for c in ("doc", "tag"))
            data, offsets = _buffers(batch.column("body"))
            at = offsets[row]
            ids, parts = _by_group(key.view(np.uint64), groups)
            yield _pack(
                ids,
                (
                    (docs[p], tags[p], start[p], stop[p], b"".join(data[a:b].tobytes() for a, b in zip((at + start)[p], (at + stop)[p])))
                    for p in parts
                ),
            )
        release_memory()

    return send


def equal_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A bucket id for each window start; ids are equal exactly if all ``WIDTH`` bytes are.

    Bucket-pointer refinement. Positions in buckets of their own are final and
    never sorted again.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    grams = np.zeros(len(data), np.uint64)
    for i in range(8):
        grams |= padded[i : i + len(data)].astype(np.uint64) << np.uint64(8 * i)
    _, bucket, size = np.unique(grams, return_inverse=True, return_counts=True)
    active, depth, ids = np.flatnonzero(size[bucket] > 1), 8, len(size)
    bucket = bucket.astype(np.uint64)
    while depth < WIDTH:
        step = min(depth, WIDTH - depth)
        if depth + step == WIDTH:
            active = active[np.isin(active, starts, assume_unique=True)]
        later = np.minimum(active + step, len(data) - 1)
        pairs = bucket[active] << np.uint64(32) | bucket[later]
        _, refined, size = np.unique(pairs, return_inverse=True, return_counts=True)
        bucket[active] = refined.astype(np.uint64) + np.uint64(ids)
        active, depth, ids = active[size[refined] > 1], depth + step, ids + len(size)
    return bucket[starts]


def _later_copies(ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal one before them."""
    order = np.argsort(ids, kind="stable")
    later = np.zeros(len(ids), bool)
    later[order[1:]] = ids[order[1:]] == ids[order[:-1]]
    return later


def _compare_texts(group: pa.Table) -> pa.Table:
    """The spans of one reduce group's texts that an earlier equal window covers."""
    docs, tags, start, stop, texts = zip(*_unpack(group))
    docs, tags, start, stop = map(np.concatenate, (docs, tags, start, stop))
    size, texts = stop - start, np.frombuffer(b"".join(texts), np.uint8)
    at, order = np.cumsum(size) - size, np.lexsort((start, tags, docs))
    docs, tags, start, size, at = (x[order] for x in (docs, tags, start, size, at))
    # With the texts in document order, the first of equal windows is the earliest.
    body = np.concatenate([texts[a : a + k] for a, k in zip(at.tolist(), size.tolist())])
    n, base = size - WIDTH + 1, np.cumsum(size) - size
    which = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    later = np.flatnonzero(_later_copies(equal_windows(body, base[which] + offset)))
    new = np.ones(len(later), bool)  # neighbouring windows of one run form one span
    new[1:] = (np.diff(later) > 1) | (np.diff(which[later]) > 0)
    head = np.flatnonzero(new)
    run = which[later[head]]
    found = np.zeros(len(head), RUN)
    found["doc"], found["tag"], found["start"] = docs[run], tags[run], start[run] + offset[later[head]]
    return _spans(found, np.diff(np.r_[head, len(later)]) + WIDTH - 1)


def repeated_spans(bodies: DataFrame) -> DataFrame:
    """``doc, tag, start, stop``: byte spans that repeat earlier text, overlapping ones included.

    ``bodies`` has ``doc`` and ``tag`` (longs that order and identify the
    documents, without nulls) and ``body`` (binary, null for none).
    """
    counts = bodies.select("body").mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = store(counts, "run-keys")
    total = sum(row.n for row in counts.where("key is null").collect())  # one row at most
    least = max(FREQUENT, math.ceil(total / MOST_FREQUENT))
    # At most total / least keys reach this: ten million, 80 MB, at any input size.
    often = counts.where((F.col("n") >= least) & F.col("key").isNotNull()).select("key").toArrow()
    frequent = np.sort(often.column("key").to_numpy().view(np.uint64))
    sent = bodies.mapInArrow(_send_runs(frequent, math.ceil(total / GROUP_RUNS) or 1), PACKED)
    compared = store(sent.groupBy("bucket").applyInArrow(_compare_runs, SPANS), "runs")

    unclear = compared.where("key is not null")
    size = unclear.agg(F.sum(F.col("stop") - F.col("start")).alias("n")).first().n or 0
    wanted = unclear.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop", "key")).alias("wanted"))
    texts = bodies.join(wanted, ["doc", "tag"]).mapInArrow(_send_texts(math.ceil(size / GROUP_BYTES) or 1), PACKED)
    partly = texts.groupBy("bucket").applyInArrow(_compare_texts, SPANS)
    return compared.where("key is null").union(partly).drop("key")


def _cut(body: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(body, spans):
        text, merged = text.as_py() or b"", []
        for start, stop in sorted((c["start"], c["stop"]) for c in cuts.as_py() or ()):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(stop, merged[-1][1])
            else:
                merged.append([start, stop])
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if merged else text
        rows.append((kept, len(text) - len(kept), len(merged)))
    kept, removed, n = zip(*rows) if rows else ((), (), ())
    release_memory()
    return pa.StructArray.from_arrays(
        [pa.array(kept, "binary"), pa.array(removed, "int64"), pa.array(n, "int64")], ["kept", "n_removed", "n_spans"]
    )


def remove_repeats(docs: DataFrame, result: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``result``: ``kept`` (the bytes left), ``n_removed`` and ``n_spans``.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty, and rows
    without an id come last in order. Rows with equal ids are told apart by a
    hash of their text; exact repeats of a row count as one document.
    """
    doc, tag, spans = (fresh(c, docs.columns) for c in ("doc", "tag", "spans"))
    last = F.lit((1 << 63) - 1).cast("long")
    place = F.coalesce(F.col("doc_id").cast("long"), last)
    repeated_ids = not docs.groupBy(place.alias("id")).count().where("count > 1").isEmpty()
    keyed = docs.withColumns({doc: place, tag: F.xxhash64("text") if repeated_ids else F.lit(0).cast("long")})
    bodies = keyed.select(F.col(doc).alias("doc"), F.col(tag).alias("tag"), F.col("text").cast("binary").alias("body"))
    # Exact repeats of a row are one document.
    bodies = bodies.dropDuplicates(["doc", "tag"]) if repeated_ids else bodies
    found = repeated_spans(bodies).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias(spans))
    cut_out = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")
    cut = keyed.join(found.toDF(doc, tag, spans), [doc, tag], "left")
    return cut.withColumn(result, cut_out(F.col("text").cast("binary"), F.col(spans))).drop(doc, tag, spans)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed",
        "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts, in their own columns.

    A character that a cut leaves incomplete goes too. Documents of which
    nothing is left are dropped; those that were empty before stay.
    """

    @F.arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], "string")

    result = fresh("repeats", docs.columns)
    cut = remove_repeats(docs, result)
    text = F.when(F.col(result)["n_removed"] > 0, decoded(F.col(result)["kept"])).otherwise(F.col("text"))
    return (
        cut.where((F.col(result)["n_removed"] == 0) | (F.octet_length(F.col(result)["kept"]) > 0))
        .withColumn("text", text)
        .select(docs.columns)
    )
