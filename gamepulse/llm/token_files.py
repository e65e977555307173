"""Token ids of a corpus in compact binary files.

Every id takes as many bits as the largest id of the vocabulary needs. Eight ids fill
whole bytes, so numpy packs and unpacks them without loops over ids, and reading can
start at any group of eight. Documents follow each other in ascending order of their
id, each from a new group on.

A folder of token files is a Parquet table of blocks. A block holds whole documents with
about ``BLOCK_IDS`` ids and says where each of them starts, so a reader takes only the
blocks and bytes that it needs. Spark writes the table, so lost tasks are repeated and
any storage that Spark reaches will do.

* ``shard, block``: the order of the blocks;
* ``first``: how many ids its shard has before the block;
* ``doc_ids, sizes, offsets``: per document its id, number of ids and first byte;
* ``bits, packed``: bits per id, and the packed ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamepulse.session import job_folder

from .common import BYTE_CHARACTERS, read_table, release_memory

#: Ids per block, unless a single document has more.
BLOCK_IDS = 1 << 18
#: Pieces of text whose ids a worker remembers (about 200 MB).
REMEMBERED = 1_000_000

BLOCKS = (
    "shard int, block int, first long, n_ids long, doc_ids array<long>, sizes array<long>, "
    "offsets array<long>, bits int, packed binary"
)
#: White space that is more than one space, and a single space between other characters.
GAP, BETWEEN = re.compile(r"\s\s"), re.compile(r"(?<=\S) (?=\S)")
#: Words of Latin letters.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each (at most 32), lowest bit first; the last group of eight is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), bits + 4), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for b in range(-(-(shift + bits) // 8)):
            packed[:, byte + b] |= (value >> np.uint64(8 * b)).astype(np.uint8)
    return packed[:, :bits].tobytes()


def unpack(packed: bytes | memoryview, bits: int, count: int, first: int = 0) -> np.ndarray:
    """``count`` ids from the one numbered ``first`` on; only their bytes are read."""
    start, skipped = divmod(first, 8)
    n = -(-(skipped + count) // 8)
    stored = np.frombuffer(packed, np.uint8, n * bits, start * bits).reshape(n, bits)
    data = np.zeros((n, bits + 4), np.uint8)
    data[:, :bits] = stored
    ids = np.empty((n, 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(n, np.uint64)
        for b in range(-(-(shift + bits) // 8)):
            value |= data[:, byte + b].astype(np.uint64) << np.uint64(8 * b)
        ids[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[skipped : skipped + count]


class TextEncoder(dict):
    """Encodes texts with a tokenizer file, each distinct piece between spaces only once.

    Byte-level rules start a new token at a single space between other characters, so
    cutting there changes no id. Keys are the pieces after such a space; a text's first
    piece has one space put before it, which no other key starts with.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        splits = rules["pre_tokenizer"] or {}
        self.separable = (
            rules["normalizer"] is None
            and splits.get("type") == "ByteLevel"
            and splits["use_regex"]
            and not splits["add_prefix_space"]
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"])
        )
        top = max(self.library.get_vocab(with_added_tokens=True).values())
        self.bits = max(top.bit_length(), 1)

    def __missing__(self, key: str) -> bytes:
        word = key.rstrip(".,;:!?")
        if word != key and word[-1:].isalnum():
            # Punctuation after a letter or digit starts a new token, too.
            ids = self[word] + self[" " + key[len(word) :]]
        elif LETTERS.fullmatch(key):
            # With the space before it, a word of letters is one piece for the merges, byte by byte.
            piece = (" " + key).encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = array("I", [token.id for token in self.library.model.tokenize(piece)]).tobytes()
        else:
            ids = self._ids(key[1:] if key[:1] == " " else " " + key)
        if len(key) < 40:
            self[key] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not self.separable:
            return np.frombuffer(self._ids(text), np.uint32)
        if len(self) > REMEMBERED:
            self.clear()
        pieces = BETWEEN.split(text) if GAP.search(text) else text.split(" ")
        pieces[0] = " " + pieces[0]
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.uint32)


@lru_cache(1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _write_blocks(definition: str, end_id: int | None):
    """Turns a shard's documents, in their order, into blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(definition), TaskContext.get().partitionId()
        end = np.array([] if end_id is None else [end_id], np.uint32)
        first = block = 0
        doc_ids, sizes, parts = [], [], []

        def close() -> pa.RecordBatch:
            room = -(-np.array(sizes) // 8) * 8
            places = np.cumsum(room) - room
            ids = np.zeros(room.sum(), np.uint32)
            for at, part in zip(places.tolist(), parts):
                ids[at : at + len(part)] = part
            offsets = (places // 8 * encoder.bits).tolist()
            row = [shard, block, first, sum(sizes), doc_ids, sizes, offsets, encoder.bits, pack(ids, encoder.bits)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.int32(), pa.binary()]
            names = [part.split()[0] for part in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encoder.encode(text.as_py() or ""), end])
                if parts and sum(sizes) + len(ids) > BLOCK_IDS:
                    yield close()
                    first, block, doc_ids, sizes, parts = first + sum(sizes), block + 1, [], [], []
                doc_ids.append(doc_id)
                sizes.append(len(ids))
                parts.append(ids)
        if parts:
            yield close()
        release_memory()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0) -> None:
    """Encode ``docs`` (``doc_id, text``) and write token files to the new folder ``path``.

    Documents are in ascending order of ``doc_id``; those without one come first, and equal
    ids are ordered by a hash of the text. A null text is an empty one. ``end_id`` follows
    every document. The tokenizer file is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(_write_blocks(definition, end_id), BLOCKS).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, doc_ids, sizes, offsets, bits, packed = (column[row] for column in batch.columns)
            bits, sizes, data = bits.as_py(), sizes.values.to_numpy(), memoryview(packed.as_buffer())
            # All ids of the block at once; a document starts where its first byte's group does.
            ids = unpack(data, bits, len(data) // bits * 8)
            places = offsets.values.to_numpy() // bits * 8
            texts = [ids[at : at + size].astype("<u4").tobytes() for at, size in zip(places.tolist(), sizes.tolist())]
            starts = start.as_py() + np.cumsum(sizes) - sizes
            columns = [doc_ids.values, pa.array(starts), pa.array(sizes), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` is the number of ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard, that is per written file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(starts, "shard").select(
        (F.col("before") + F.col("first")).alias("start"), "doc_ids", "sizes", "offsets", "bits", "packed"
    )
    return placed.mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids binary")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes token files of all documents, reads them back and lists each document's place and checksum."""
    path = job_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
