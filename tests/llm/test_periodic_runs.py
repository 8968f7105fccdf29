"""Runs of repeated words against brute force. The texts are made up for the test."""

import hashlib
import random

import numpy as np
import pandas as pd

from autolake.llm import periodic_runs
from autolake.llm.periodic_runs import find_runs, run_summary


def _brute_force(words):
    """Runs as (start, period, length), by comparing every word with the one a period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period) and end > at:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _word_sequence(rng):
    size, letters = rng.randint(0, 260), rng.choice([1, 2, 3, 20])
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randint(0, 4)):
        if size > 10:
            start = rng.randrange(size)
            period, length = rng.randint(1, max(1, (size - start) // 3)), rng.randint(0, size - start)
            for i in range(start + period, start + length):
                words[i] = words[i - period]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = _word_sequence(rng)
        assert [(s, p, n) for s, n, p in find_runs(np.array(words, np.int64)).tolist()] == _brute_force(words)


def test_long_sequences_with_nested_periods():
    inner = [0] * 40 + [1]
    words = [7, *(inner * 5 + [2]) * 4, 8]
    assert [(s, p, n) for s, n, p in find_runs(np.array(words)).tolist()] == _brute_force(words)
    assert find_runs(np.tile(np.arange(5000), 40)).tolist() == [[0, 200_000, 5000]]


def test_texts_searched_together_or_alone(monkeypatch):
    texts = pd.Series(["a b " * n for n in (0, 2, 4, 30, 1, 9)])
    together = [row for chunk in periodic_runs._chunks(texts) for row in periodic_runs._search(chunk)]
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 10)
    assert [row for chunk in periodic_runs._chunks(texts) for row in periodic_runs._search(chunk)] == together
    assert together[3] == (60, [{"start": 0, "length": 60, "period": 2}], "a b")


def test_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "é é " * 9, *[" ".join(map(str, _word_sequence(rng))) for _ in range(60)]]
    texts += texts[-1:]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in run_summary(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row = _brute_force(words), rows[i]
        best = max(runs, key=lambda r: (r[2] / r[1], -r[0], -r[1]), default=(None, None, None))
        assert (row.n_runs, row.start, row.period, row.length) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[2] // best[1] if runs else None)
        dropped = {w for s, p, n in runs for w in range(s + p, s + n)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, p, n in runs).encode()).hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
