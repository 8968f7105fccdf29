"""Benchmark passages in training documents, found also where some of their words were replaced.

Seeds are hashes of the words at the marked places of fixed masks; the unmarked places may hold
anything. A seed that a document shares with the benchmark fixes how the two line up, and the words
along that alignment decide: an overlap counts if it is long enough and nearly all its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.hashing import window_hashes, word_hashes
from autolake.sources.tables import read_table

#: Marked places count, the others may differ, so that a replaced word spoils only some of the seeds around it.
MASKS = ("11111", "1101011", "1010010011")
#: Words that agree within an overlap, and the least share of them. Shorter items count when whole.
MIN_WORDS = 12
MIN_SHARE = 0.8
#: Benchmark words sent to the executors at once (about 100 bytes each); longer benchmarks take several passes.
BLOCK_WORDS = 1_000_000

_FILTER_BITS = 20


@dataclass(frozen=True)
class _Block:
    """Distinct benchmark texts, each with the ids of its items, and their seeds in order of hash."""

    items: list[list[int | None]]
    words: list[np.ndarray]
    seeds: list[np.ndarray]
    places: list[np.ndarray]
    present: np.ndarray

    @classmethod
    def of(cls, items: list[list[int | None]], words: list[np.ndarray]) -> "_Block":
        present = np.zeros(1 << _FILTER_BITS, bool)
        seeds, places = [], []
        for mask in MASKS:
            hashed = [window_hashes(w, _offsets(mask)) for w in words]
            flat = np.concatenate(hashed)
            place = np.concatenate([np.stack([np.full(len(h), i), np.arange(len(h))], 1) for i, h in enumerate(hashed)])
            order = np.argsort(flat, kind="stable")
            seeds.append(flat[order])
            places.append(place[order])
            present[flat >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(items, words, seeds, places, present)

    def matches(self, text: str | None) -> list[dict]:
        """Overlaps of a text with the block's items: item, first and last word in the text, words that agree."""
        words = word_hashes(text)
        lines: set[tuple[int, int]] = set()
        for mask, seeds, places in zip(MASKS, self.seeds, self.places, strict=True):
            hashed = window_hashes(words, _offsets(mask))
            at = np.flatnonzero(self.present[hashed >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(seeds, hashed[at], "left"), np.searchsorted(seeds, hashed[at], "right")
            for i, a, b in zip(at[high > low], low[high > low], high[high > low], strict=True):
                lines.update((int(item), int(i) - int(j)) for item, j in places[a:b])
        found = []
        for item, shift in sorted(lines):
            own = self.words[item]
            first, last = max(0, -shift), min(len(own), len(words) - shift)
            run = _longest_run(own[first:last] == words[first + shift : last + shift])
            if run and run[2] >= min(MIN_WORDS, MIN_SHARE * len(own)):
                place = {"first_word": first + shift + run[0], "last_word": first + shift + run[1], "agreeing": run[2]}
                found += [{"item_id": name, **place} for name in self.items[item]]
        return found


def _offsets(mask: str) -> tuple[int, ...]:
    return tuple(i for i, mark in enumerate(mask) if mark == "1")


def _longest_run(agree: np.ndarray) -> tuple[int, int, int] | None:
    """The longest stretch with the least share of agreeing words, without others at its ends: first, last, agreeing."""
    total = np.concatenate([[0.0], np.cumsum(np.where(agree, 1 - MIN_SHARE, -MIN_SHARE))])
    # A stretch has the share if the total does not fall over it; ``highest`` is what the total still reaches from each place on.
    highest = np.maximum.accumulate(total[::-1])
    ends = len(agree) - np.searchsorted(highest, total - 1e-9)
    start = int(np.argmax(ends - np.arange(len(total))))
    places = start + np.flatnonzero(agree[start : ends[start]])
    return (int(places[0]), int(places[-1]), len(places)) if len(places) else None


def _blocks(benchmark: DataFrame) -> Iterator[_Block]:
    """The benchmark in blocks of bounded size; items without words are left out, equal ones in a block share their words."""
    names: dict[bytes, dict[int | None, None]] = {}
    words, size = [], 0
    for item, text in benchmark.toLocalIterator():
        own = word_hashes(text)
        if not len(own):
            continue
        key = own.tobytes()
        if key not in names:
            names[key] = {}
            words.append(own)
            size += len(own)
        names[key][item] = None
        size += 1
        if size >= BLOCK_WORDS:
            yield _Block.of([list(ids) for ids in names.values()], words)
            names, words, size = {}, [], 0
    if words:
        yield _Block.of([list(ids) for ids in names.values()], words)


_OVERLAPS = "array<struct<item_id:bigint,first_word:int,last_word:int,agreeing:int>>"


def _overlaps_with(block: Broadcast):
    @F.pandas_udf(_OVERLAPS)
    def overlaps(texts: pd.Series) -> pd.Series:
        return pd.Series([block.value.matches(text) for text in texts], dtype=object)

    return overlaps


def benchmark_overlaps(text: Column | str, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Column:
    """Column of overlaps of ``text`` with the items of ``benchmark``; an empty array if there are none.

    The benchmark is the small side. It goes to the executors in blocks of bounded size, each a pass
    over the texts that need no shuffle. Null and empty texts, and an empty benchmark, overlap nothing.
    """
    spark = benchmark.sparkSession
    found = []
    for block in _blocks(benchmark.select(F.col(item_id).cast("long"), item_text)):
        found.append(_overlaps_with(spark.sparkContext.broadcast(block))(text))
    return F.array_distinct(F.concat(*found)) if found else F.array().cast(_OVERLAPS)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, each with the items and where they lie (in words)."""
    docs = read_table(spark, tables_dir, "documents")
    overlaps = benchmark_overlaps("text", read_table(spark, tables_dir, "benchmark"))
    return (
        docs.select("doc_id", overlaps.alias("overlaps"))
        .where(F.size("overlaps") > 0)
        .select("doc_id", F.array_distinct("overlaps.item_id").alias("item_ids"), "overlaps")
    )
