"""Stretches of text that repeat themselves right away, found with string synchronising sets.

A run is a stretch of words with a smallest period q that is at least four periods and six words
long, and that no neighbouring word extends. Small periods are found by comparing every word with the
one q places on. Larger ones are found at dyadic scales: at scale t, places are selected by the hash
of the t words that follow, such that equal surroundings always select the same places. A run with a
period from t to 2t then holds a selected place and its copy one period on, so pairs of selected places
with equal words propose all its periods. Words inside runs of much smaller periods select nothing:
those runs are known from the scales before.

Words are compared through exact ranks, never through hashes alone, so no run is missed or made up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.llm.hashing import mix

#: A run has at least so many periods and words.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Smaller periods are found by direct comparison.
FIRST_SCALE = 8
#: Short texts are searched together, up to about so many words at a time.
WORDS_AT_ONCE = 200_000

RESULT = "words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _window(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` neighbouring values, in two passes whatever the size."""
    count = len(values) - size + 1
    edge = np.iinfo(values.dtype).max if best is np.minimum else np.iinfo(values.dtype).min
    blocks = np.full(-(-len(values) // size) * size, edge, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[size - 1 : size - 1 + count])


def _synchronising_set(ranks: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Places whose ``scale`` words have the lowest hash among some ``scale`` neighbouring places.

    Places whose words all lie in a known run of at least four periods within the scale are left out.
    """
    highest = np.iinfo(np.int64).max
    hashes = (mix(ranks.astype(np.uint64)) >> np.uint64(1)).view(np.int64)
    small = known[(known[:, 2] * MIN_PERIODS <= scale) & (known[:, 1] >= scale)]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, small[:, 0], 1)
    np.add.at(change, small[:, 0] + small[:, 1] - scale + 1, -1)
    hashes[np.cumsum(change[:-1]) > 0] = highest
    if len(hashes) < scale:
        return np.zeros(0, np.int64)
    lowest = _window(hashes, scale, np.minimum)
    padded = np.concatenate([np.full(scale - 1, -1), lowest, np.full(scale - 1, -1)])
    return np.flatnonzero((_window(padded, scale, np.maximum) == hashes) & (hashes < highest))


def _proposals(ranks: np.ndarray, scale: int, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected places with equal words that are one to two scales apart: places and distances."""
    order = selected[np.argsort(ranks[selected], kind="stable")]
    places, periods = [], []
    step = 1
    while step < len(order):
        apart = order[step:] - order[:-step]
        near = (ranks[order[step:]] == ranks[order[:-step]]) & (apart < 2 * scale)
        if not near.any():
            break
        far = near & (apart >= scale)
        places.append(order[:-step][far])
        periods.append(apart[far])
        step += 1
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64),) * 2


def _extended(levels: list[np.ndarray], places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The longest stretch around each place that keeps the period: start, length, period."""
    left, right = places.copy(), places.copy()
    for level in reversed(range(len(levels))):
        ranks, size = levels[level], 1 << level
        highest = level == len(levels) - 1
        fits = np.arange(len(places))
        while len(fits):
            fits = fits[right[fits] + periods[fits] < len(ranks)]
            fits = fits[ranks[right[fits]] == ranks[right[fits] + periods[fits]]]
            right[fits] += size
            # Below the highest level, what is left is shorter than two steps.
            fits = fits if highest else fits[:0]
        fits = np.arange(len(places))
        while len(fits):
            fits = fits[(left[fits] >= size) & (left[fits] - size + periods[fits] < len(ranks))]
            fits = fits[ranks[left[fits] - size] == ranks[left[fits] - size + periods[fits]]]
            left[fits] -= size
            fits = fits if highest else fits[:0]
    return np.stack([left, right - left + periods, periods], axis=1)


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word numbers (from 0), one row each: start, length, period.

    ``longest`` bounds the length of a run where that is known, which saves scales.
    """
    words = np.asarray(words, np.int64)
    longest = min(len(words), longest or len(words))
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(FIRST_SCALE, longest // MIN_PERIODS + 1)):
        equal = np.zeros(len(words) - period + 2, bool)
        equal[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        long = length >= max(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1))
    runs = _distinct(np.concatenate(found))
    levels, scale = [words], 1
    while MIN_PERIODS * scale <= longest:
        if scale >= FIRST_SCALE:
            places, periods = _proposals(levels[-1], scale, _synchronising_set(levels[-1], scale, runs))
            if len(places):
                more = _extended(levels, places, periods)
                runs = _distinct(np.concatenate([runs, more[more[:, 1] >= MIN_PERIODS * more[:, 2]]]))
        # Ranks of twice as many words come from the ranks of both halves.
        ranks = levels[-1]
        pairs = ranks[:-scale] * (ranks.max() + 1) + ranks[scale:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
        scale *= 2
    return runs


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Words of each text, for texts of about ``WORDS_AT_ONCE`` words together."""
    chunk, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if chunk and size + len(words) > WORDS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def _search(chunk: list[list[bytes]]) -> Iterator[tuple[int, list[dict], str]]:
    """Runs and collapsed text of each text. A number of its own after each text keeps runs apart."""
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in chunk])
    flat = np.zeros(ends[-1], np.int64)
    for words, end in zip(chunk, ends, strict=True):
        flat[end - 1 - len(words) : end - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
    flat[ends - 1] = len(numbers) + np.arange(len(ends))
    runs = find_runs(flat, max(map(len, chunk)))
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    cuts = np.searchsorted(runs[:, 0], [0, *ends])
    for i, (words, end) in enumerate(zip(chunk, ends, strict=True)):
        start = end - 1 - len(words)
        own = runs[cuts[i] : cuts[i + 1]] - [start, 0, 0]
        rows = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]
        yield len(words), rows, b" ".join(compress(words, kept[start:end].tolist())).decode("utf-8")


def periodic_runs(text: Column | str) -> Column:
    """Runs of a text column, as a struct of ``words``, ``runs`` and ``collapsed``.

    ``words`` is the number of words, which ASCII white space separates. ``runs`` lists ``start`` (word
    number from 0), ``length`` and ``period`` by start, then period. ``collapsed`` holds the words
    joined by one space, without those that only repeat: what follows the first period of a run. Null
    and empty texts have no words. Texts are searched whole, each on its own, whatever their length;
    repeated rows get equal results.
    """

    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for chunk in _chunks(texts) for row in _search(chunk)]
        return pd.DataFrame(rows, columns=["words", "runs", "collapsed"])

    return search(text)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equal ones the first, then the one of the smaller period, is
    taken. ``exponent_milli`` is its length in thousandths of its period. Without runs these columns are null.
    """
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    # Quotients of whole numbers below 2 ** 25 are told apart exactly by double precision.
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = found.withColumn("best", F.array_min(order))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
