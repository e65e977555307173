"""Byte-pair encoding in linear time, and decoding.

Encoding follows the merges of a tokenizer file exactly without applying them one
by one. Of the tokens that match at a position (found for a whole word by one
Aho-Corasick pass), the longest is tried first. Two neighbouring tokens are
*compatible* if encoding their joined text would give just those two; an encoding
whose neighbours are all compatible is the one that merging gives. If no token fits
after the last one, the encoder steps back and tries a shorter one, never twice at
the same place. Compatibility is looked up in a table that fills as pairs occur.

Decoding reads every token's text from one string through a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from .common import BYTE_CHARACTERS, read_table, release_memory

#: Pieces of text whose ids a task remembers.
REMEMBERED = 600_000
#: Pairs in the compatibility table.
PAIRS = 300_000
#: Documents encoded at a time.
ROWS = 500

#: Printable text up to the end of Latin Extended-A: composed already, and lower-cased character by character.
LATIN = re.compile("[!-~\u00a1-\u017f]+")
#: Characters that Python splits at and tokenizers do not; and what both split at.
UNUSUAL, SPACES = re.compile("[\x1c-\x1f]"), re.compile("[ \t\n\r]+")


class WordEncoder:
    """The tokens of single words, for merges that use a word-end mark.

    A word is handled as a string with one character per initial symbol; the
    word's last symbol, which carries the end mark, is shifted by ``SHIFT``.
    Tokens that merges can make are numbered; their texts, ids, lengths and the
    longest other token that each starts with are in lists.
    """

    SHIFT = 0x10000

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.end = end
        plain = {token: self._symbols(token) for token in vocab}
        made_by = {}
        for left, right in merges:
            if left + right in plain:
                made_by.setdefault(plain[left + right], (plain[left], plain[right]))
        self.texts = [text for text in plain.values() if len(text) == 1 or text in made_by]
        self.number = {text: k for k, text in enumerate(self.texts)}
        ids = {plain[token]: i for token, i in vocab.items()}
        self.ids, self.lengths = [ids[text] for text in self.texts], [len(text) for text in self.texts]
        self.shorter = [
            next((self.number[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self.number), -1)
            for text in self.texts
        ]
        #: The place of each merge by its two tokens, and per token its merge's place and halves.
        self.joined = {(self.number[plain[a]], self.number[plain[b]]): place for place, (a, b) in enumerate(merges, 1)}
        self.halves = [tuple(self.number[half] for half in made_by.get(text, ())) for text in self.texts]
        self.made = [self.joined.get(halves, 0) for halves in self.halves]
        self.matches = ahocorasick.Automaton()
        for text, k in self.number.items():
            self.matches.add_word(text, k)
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}

    def _symbols(self, token: str) -> str:
        if self.end and token.endswith(self.end) and token != self.end:
            token = token[: -len(self.end)]
            return token[:-1] + chr(ord(token[-1]) + self.SHIFT)
        return token

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves exactly these two."""
        key = left << 20 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) > PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first, and look for an earlier merge across their border."""
        limit = len(self.joined) + 1
        while True:
            across = self.joined.get((left, right))
            # On the right side a merge of equal rank happens later, as merges run left to right.
            if across is not None and across < limit:
                return False
            made_left, made_right = self.made[left], self.made[right]
            if not made_left and not made_right:
                return True
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            else:
                limit, right = made_right + 1, self.halves[right][0]

    def encode(self, word: str) -> list[int]:
        """Token ids of a word given as byte characters."""
        text = word[:-1] + chr(ord(word[-1]) + self.SHIFT) if self.end else word
        if text in self.number:
            return [self.ids[self.number[text]]]
        lengths, shorter, pairs, compatible = self.lengths, self.shorter, self.pairs, self.compatible
        # The longest token at every position: of those that start there, it ends last.
        longest = [-1] * (len(text) + 1)
        for end, token in self.matches.iter(text):
            longest[end + 1 - lengths[token]] = token
        chosen, at, dead, last, token = [], 0, set(), -1, longest[0]
        while at < len(text):
            while token >= 0:
                fits = last < 0 or pairs.get(last << 20 | token)
                if (fits or fits is None and compatible(last, token)) and at + lengths[token] not in dead:
                    break
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at += lengths[token]
                last, token = token, longest[at]
            elif chosen:
                # Nothing fits after the last token, so a shorter one takes its place.
                dead.add(at)
                at -= lengths[chosen[-1]]
                token = shorter[chosen.pop()]
                last = chosen[-1] if chosen else -1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return [self.ids[token] for token in chosen]


class Codec(dict):
    """Encodes and decodes texts as a tokenizer file describes.

    As a dict it remembers the packed ids of pieces of text without white space, so
    that each distinct one is encoded once, up to ``REMEMBERED`` of them.
    """

    def __init__(self, definition: str):
        super().__init__()
        described = json.loads(definition)
        model = described["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or described.get("post_processor"):
            raise ValueError("only plain byte-pair encodings are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.plain_words = self._plain_pattern(described)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        texts = {i: token for token, i in [*model["vocab"].items(), *self.special.items()]}
        # Without a decoder in the file, tokens are joined by spaces.
        parts = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.table = np.frombuffer(b"".join(parts), np.uint8)

    @staticmethod
    def _plain_pattern(described: dict) -> regex.Pattern | None:
        """The file's word pattern, if lower-casing and splitting by it are all its rules do to Latin text."""
        steps = described["pre_tokenizer"].get("pretokenizers", [])
        cases = [n["type"] for n in (described["normalizer"] or {}).get("normalizers", [])]
        usual = [s["type"] for s in steps] == ["Split", "ByteLevel"] and cases == ["NFC", "Replace", "Lowercase"]
        if usual and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and not steps[1]["add_prefix_space"]:
            return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    def _split(self, piece: str) -> list[str]:
        """The words of a piece, one character per byte."""
        if self.plain_words and LATIN.fullmatch(piece):
            found = self.plain_words.findall(piece.lower())
            return found if piece.isascii() else [w.encode().decode("latin-1").translate(BYTE_CHARACTERS) for w in found]
        return [word for word, _ in self.split(self.normalize(piece))]

    def __missing__(self, piece: str) -> bytes:
        words = self._split(piece)
        if len(words) > 1 and self.plain_words and "".join(words).isascii():
            # Each of these words is also a piece of its own. Control characters have other signs there.
            ids = b"".join([self[word] for word in words])
        else:
            found = [i for word in words for i in self.words.encode(word)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The texts of tokens, with a space between them."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.table[places].tobytes()[:-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        Splitting at white space first changes nothing, as no word spans it.
        """
        if len(self) > REMEMBERED:
            self.clear()
        found: list[bytes] = []
        for k, section in enumerate(self.specials.split(text) if self.specials else [text]):
            if k % 2:
                found.append(struct.pack("<I", self.special[section]))
            else:
                found += map(self.__getitem__, SPACES.split(section) if UNUSUAL.search(section) else section.split())
        return b"".join(found)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``tokens`` (replaced if it exists).

    It holds ``ids``, packed as little-endian unsigned 32-bit integers, and the
    ``decoded`` text. Null texts are empty and give no ids. The file is read once, on
    the driver.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    kept = docs.drop("tokens")
    text = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(definition)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [codec.encode(t.as_py() or "") for t in part.column(text)]
                decoded = [codec.decode(np.frombuffer(i, "<u4").astype(np.int32)) for i in ids]
                tokens = [pa.array(ids, "binary"), pa.array(decoded, "binary").cast("string")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.StructArray.from_arrays(tokens, ["ids", "decoded"])], [*part.schema.names, "tokens"]
                )
        # The worker process lives on beside other tasks and keeps none of this.
        del codec
        release_memory()

    tokens = StructType().add("ids", "binary").add("decoded", "string")
    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("tokens", tokens)]))


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the text they decode to."""
    return tokenize(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document with the default tokenizer."""
    return token_digests(read_table(spark, folder, "documents"))
