"""Byte-pair encoding by dynamic programming over the prefixes of each word.

The last token of every prefix of a word is unique: of the vocabulary entries that end there, it is
the one that byte-pair merging would leave standing next to the last token of what precedes it. So
one pass over the word stores a last token per prefix, and following them back from the end gives
the ids, without replaying any merges.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"

_END = "</w>"
#: Marks the end of a word in the match automaton; no byte is written as this character.
_STOP = "\0"
#: Encoded words that a task remembers, and their greatest length; the next text after that starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 64


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Remembered(dict):
    """Ids of text parts, packed as 32-bit integers; parts that are new are encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= REMEMBERED_LENGTH:
            self[part] = ids
        return ids


class WordBpe:
    """Encoder and decoder for a tokenizer file that splits lower-cased text into words."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.tokens = {i: token for token, i in self.vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: content for content, i in self.special.items()})
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (self.vocabulary[left], self.vocabulary[right])
            self.rank[pair] = rank
            self.parts[self.vocabulary[left + right]] = (*pair, rank)
        self.endings = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            ends = token.endswith(_END) and token != _END
            text = token.removesuffix(_END) if ends else token
            self.endings.add_word(text + _STOP * ends, (i, len(text) + ends))
        self.endings.make_automaton()
        self.compatible = lru_cache(maxsize=1 << 18)(self._compatible)
        self.known = _Remembered(self._encode_part)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is built, each with the rank that absorbs it."""
        chain = [(token, math.inf)]
        while token in self.parts:
            *parts, rank = self.parts[token]
            token = parts[side]
            chain.append((token, rank))
        return chain[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' texts side by side leaves exactly these two tokens.

        Replays both edges in merge order; a merge across the boundary that comes before either
        edge is absorbed would join them. Equal ranks resolve from the left, as merging does.
        """
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = self.rank.get((a, b), math.inf)
            if across < a_until and across <= b_until and across < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word (already lower-cased and normalised)."""
        text = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        size, compatible = len(text), self.compatible
        # The mark after the word counts as its last letter, so that only word-end tokens reach it.
        last: list[int | None] = [None] * (size + 2)
        starts = [0] * (size + 2)
        for at, (token, length) in self.endings.iter(text + _STOP):
            end = at + 1
            if end == size or last[end] is not None:
                continue
            start = end - length
            if start == 0 or (last[start] is not None and compatible(last[start], token)):
                last[end], starts[end] = token, start
        ids, at = [], size + 1
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        words = self.words.findall(part)
        if words == [part]:
            return array("i", self.encode_word(part)).tobytes()
        return b"".join([self.known[word] for word in words])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null and empty texts have none. Special tokens in the text keep their ids."""
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found: list[bytes] = []
        text = text or ""
        for piece in self.split_special.split(text) if self.split_special and "<|" in text else [text]:
            if piece in self.special:
                found.append(array("i", [self.special[piece]]).tobytes())
                continue
            # No word holds a space or line break, so what stands between them can be looked up as a whole.
            parts = normalize("NFC", piece).replace("Σ", "σ").lower().replace("\n", " ").split(" ")
            found.extend(map(self.known.__getitem__, parts))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids) -> str:
        """The tokens' texts, word-end marks included, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordBpe(json.load(file))


def tokenizer_functions(spark: SparkSession, vocabulary_path: str):
    """Column functions ``encode(text) -> array<int>`` and ``decode(ids) -> string`` for a tokenizer file.

    ``vocabulary_path`` is read where the job starts and sent to every executor. Null texts encode
    to no ids; no ids decode to an empty string.
    """
    spark.sparkContext.addFile(vocabulary_path)
    name = os.path.basename(vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        ids = [bpe.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)])
        values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        return pa.array([bpe.decode(row.values.to_pylist()) if row.is_valid else "" for row in ids], pa.string())

    return encode, decode


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``token_ids`` and ``decoded``; existing columns of these names are replaced."""
    encode, decode = tokenizer_functions(docs.sparkSession, vocabulary_path)
    return docs.withColumn("token_ids", encode(F.col(text))).withColumn("decoded", decode("token_ids"))


def ids_digest(ids: str) -> Column:
    return F.sha2(F.concat_ws(" ", F.col(ids).cast("array<string>")), 256)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
