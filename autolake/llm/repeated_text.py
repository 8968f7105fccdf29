"""Removal of long byte strings that occur more than once in a corpus.

A radix sort of all suffixes, cut off at the length that counts as a repeat, would leave exactly the
repeated strings in groups of equals. This is that sort with its first passes made cheap:

* Neighbouring suffixes are handled together. Each run of string starts within reach of the same
  anchor (the least hash of ``gram`` bytes, so equal texts choose equal anchors) is one row.
* The first digit is the anchor's bytes. Rows that are alone with theirs hold no repeat and leave.
* The second digit is all bytes of the run. Groups in which all rows agree are repeated as a whole.
* Only where both kinds meet, at the edges of repeats, is the last digit taken: the full string at
  every start of one row of each kind. Groups of equals there are the repeated strings.

Every pass is a grouping by hash that sums up before it shuffles, so frequent passages stay small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.hashing import mix
from autolake.llm.near_duplicates import with_row_key
from autolake.llm.tables import saved
from autolake.sources.tables import read_table

#: Bytes from which a repeated string is removed.
MIN_BYTES = 400

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SLICE = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)


def _gram(length: int) -> int:
    """Bytes of an anchor: a power of two, more than half of the string length."""
    return 1 << max(0, length.bit_length() - 1)


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (a power of two) from each place, by doubling."""
    hashed, width = _BYTES[data], 1
    while width < size:
        hashed = hashed[:-width] * _ODD + hashed[width:]
        hashed ^= hashed >> np.uint64(31)
        width *= 2
    return mix(hashed)


def _strings(grams: np.ndarray, size: int, starts: np.ndarray, lengths, steps: int) -> np.ndarray:
    """Hash of longer strings, from overlapping grams that cover them."""
    out = np.zeros(len(starts), np.uint64)
    for step in range(steps + 1):
        out = out * _ODD + grams[starts + (lengths - size) * step // steps]
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each place."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def string_runs(data: bytes, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of string starts with the same anchor: first start, number of starts, anchor hash and hash of all their bytes."""
    size = _gram(length)
    reach = length - size + 1
    steps = -(-(2 * length - 2 * size) // size)
    raw = np.frombuffer(data, np.uint8)
    for low in range(0, len(raw) - length + 1, _SLICE):
        grams = _grams(raw[low : low + _SLICE + length - 1], size)
        places = np.arange(len(grams), dtype=np.uint64)
        anchor = (_least((grams & ~_PLACE) | places, reach) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        counts = np.diff(starts, append=len(anchor))
        anchor = anchor[starts]
        whole = _strings(grams, size, starts, counts + length - 1, steps)
        yield {
            "start": starts + low, "starts": counts, "anchor": grams[anchor].view(np.int64),
            "whole": mix(whole ^ mix((counts * length + anchor - starts).astype(np.uint64))).view(np.int64),
        }


def _packed(text: Column | str) -> Column:
    """UTF-8 bytes of a text, compressed: whole texts are most of what the joins below move."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress((text or "").encode("utf-8", "replace"), 1) for text in texts], dtype=object)

    return pack(text)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                pd.DataFrame({"row_key": key, **run}) for key, text in zip(frame["row_key"], frame["text"], strict=True) if text
                for run in string_runs(text.encode("utf-8", "replace"), length)
            ]
            if found:
                yield pd.concat(found)

    return docs.select("row_key", "text").mapInPandas(scan, "row_key bigint, start int, starts int, anchor bigint, whole bigint")


def _edge_strings(docs: DataFrame, length: int) -> DataFrame:
    """Every full string of the runs listed in ``docs.runs``, as hash, with its place in the run."""
    size = _gram(length)
    steps = -(-(length - size) // size)

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for packed, runs in zip(frame["packed"], frame["runs"], strict=True):
                raw = np.frombuffer(zlib.decompress(packed), np.uint8)
                for run in runs:
                    grams = _grams(raw[run["start"] : run["start"] + run["starts"] + length - 1], size)
                    places = np.arange(run["starts"])
                    strings = _strings(grams, size, places, length, steps)
                    found.append(pd.DataFrame({"whole": run["whole"], "place": places, "string": strings.view(np.int64)}))
            if found:
                yield pd.concat(found)

    return docs.select("packed", "runs").mapInPandas(expand, "whole bigint, place int, string bigint")


def repeated_ranges(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Byte ranges of ``docs`` (``row_key``, ``text``) covered by repeated strings: ``row_key``, ``start``, ``end``."""
    runs = saved(_runs(docs, length), "runs")
    groups = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    alike = saved(
        runs.join(groups.select("anchor", (F.col("low") == F.col("high")).alias("same")), "anchor").select("row_key", "start", "starts", "whole", "same"),
        "alike",
    )
    kinds = alike.where("not same").groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "start", "starts")).alias("one"))
    kinds = saved(kinds, "kinds")
    listed = kinds.groupBy("one.row_key").agg(F.collect_list(F.struct("one.start", "one.starts", "whole")).alias("runs"))
    strings = saved(_edge_strings(docs.select("row_key", _packed("text").alias("packed")).join(listed, "row_key"), length), "strings")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    edges = strings.join(twice, "string").groupBy("whole").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Strings of one run overlap, so the first and the last repeated one bound what they cover.
    found = kinds.where("n = 1").join(edges, "whole").select("whole", "first", "last")
    covered = alike.join(found, "whole", "left").join(kinds.where("n > 1").select("whole", F.lit(True).alias("again")), "whole", "left")
    everything = F.col("same") | F.coalesce("again", F.lit(False))
    return covered.where(everything | F.col("first").isNotNull()).select(
        "row_key", (F.col("start") + F.when(everything, 0).otherwise(F.col("first"))).alias("start"),
        (F.col("start") + F.when(everything, F.col("starts") - 1).otherwise(F.col("last")) + length).alias("end"),
    )


def _cut(data: bytes, ranges) -> tuple[bytes, int, int]:
    """What is left outside the ranges, the bytes removed, and the number of gaps that this leaves."""
    kept, at, removed, gaps = [], 0, 0, 0
    last = -1
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if start > last:
            gaps += 1
            kept.append(data[at:start])
            last = start
        removed += max(0, end - max(start, last))
        at = last = max(last, end)
    return b"".join([*kept, data[at:]]), removed, gaps


def without_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) without the strings of ``length`` UTF-8 bytes that also start anywhere else.

    The other occurrence may be in the same document and may overlap; all occurrences go. Strings are
    judged on the given texts and never span documents. Returns per row ``doc_id``, ``kept`` (the
    remaining bytes, which may cut a character), ``n_bytes`` before, ``n_removed``, and ``n_spans``,
    the removed stretches. Null and empty texts have no bytes; a repeated row repeats all its strings.
    """
    docs = with_row_key(docs)
    ranges = repeated_ranges(docs, length).groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    @F.pandas_udf("n_bytes bigint, kept binary, n_removed bigint, n_spans bigint")
    def cut(packed: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        texts = map(zlib.decompress, packed)
        rows = [(len(text), *_cut(text, r if r is not None else ())) for text, r in zip(texts, ranges, strict=True)]
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "n_removed", "n_spans"])

    packed = docs.select("doc_id", "row_key", _packed("text").alias("packed"))
    return packed.join(ranges, "row_key", "left").select("doc_id", cut("packed", "ranges").alias("cut")).select("doc_id", "cut.*")


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
