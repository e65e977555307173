"""Token files against the tokenizer library, document by document."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamepulse.llm import token_files
from stored_tables import data_dir

# Made up for the test: nulls, repeated rows and ids, odd white space, punctuation runs, a long text.
ODD = [
    (7, "a  b\t c\n\n d   e\x1cf"),
    (None, "no id"),
    (3, None),
    (4, ""),
    (4, "   "),
    (5, "<|endoftext|> and more <|endoftext|>"),
    (6, "don't won't 12,500.75!? (x) ...,,, naïve Été \U0001f600 é"),
    (6, "don't won't 12,500.75!? (x) ...,,, naïve Été \U0001f600 é"),
    (-2, "word, word. word; " * 3000),
    (8, " leading and trailing "),
]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_round_trip_from_any_place(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 8, 9, 100):
        ids = rng.integers(0, 1 << bits, count, dtype=np.uint64)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-count // 8) * bits
        for first in {0, count // 3, count // 2}:
            some = token_files.unpack(packed, bits, count - first, first)
            assert some.tolist() == ids[first:].tolist()


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for k, docs in enumerate((odd.withColumn("START", F.lit(1)), stored, odd.limit(0))):
        path = f"{tmp_path}/{tokenizer}-{k}"
        token_files.write_token_files(docs, path, file)
        found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
        library = Tokenizer.from_file(file)
        encode = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        want = sorted((r.doc_id is not None, r.doc_id or 0, encode(r.text)) for r in docs.select("doc_id", "text").collect())
        assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in found) == want
        assert [r.doc_id for r in found] == sorted([r.doc_id for r in found], key=lambda i: (i is not None, i or 0))
        at = 0
        for r in found:
            assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
            at += r.n_tokens
