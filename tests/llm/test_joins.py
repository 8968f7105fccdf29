"""Operators that compare rows with each other, against brute force, and the toxicity model on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from autolake.llm import near_duplicates
from autolake.llm.embeddings import _groups, _meetings, vector_links
from autolake.llm.hashing import shingle_set
from autolake.llm.near_duplicates import _SAMPLES, _buckets, near_duplicate_classes
from autolake.llm.repeated_text import without_repeats
from autolake.llm.toxicity import fit_toxicity, toxicity_scores


def _components(size, links):
    """Lowest place reachable from each place."""
    low = list(range(size))
    while True:
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 9)
    texts = [None, "", "... !", "two words", "Two, words!", "a"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, row_key string")
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    count, low = Counter(i for pair in links for i in pair), _components(len(texts), links)
    rows = near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.kept) for r in rows} == {i: (low[i], count[i], low[i] == i) for i in range(len(texts))}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_sets_that_no_split_parts_all_meet(spark):
    size = 2500
    sets = spark.range(size).selectExpr("id as set_key", "array(1L, 2L) as tokens").withColumn("signature", F.lit(bytearray(_SAMPLES)))
    met = np.zeros((size, size), bool)
    for _, part in _buckets(sets).toPandas().groupby(["path", "part"]):
        met[np.ix_(part["set_key"], part["set_key"])] = True
    assert met.all()


def test_small_groups_are_handed_over_together(spark):
    pairs = spark.range(4000).selectExpr("id div 2 as root", "2L as n")
    large = spark.range(600).selectExpr("-1L - id % 2 as root", "300L as n")
    packs = near_duplicates._packed(pairs.union(large)).groupBy("pack").agg(F.count("*").alias("sets"), F.collect_set("root").alias("roots")).collect()
    assert sorted(row.sets for row in packs if min(row.roots) < 0) == [300, 300]
    assert 10 < len(packs) < 25 and max(row.sets for row in packs) < 3 * near_duplicates.PACK


def test_buckets_of_connected_sets_are_left_out(spark):
    sets = spark.range(6).selectExpr("id as set_key", "array(if(id < 3, 1L, 2L)) as tokens").withColumn("signature", F.lit(bytearray(_SAMPLES)))
    roots = spark.range(4).selectExpr("id as set_key", "0L as root")
    assert {row.set_key for row in _buckets(sets, roots).collect()} == {3, 4, 5}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 200])
def test_large_group_of_near_copies_equals_brute_force(spark, monkeypatch, block):
    """More near copies than a bucket holds, each with links to some of the others only. The words are made up for the test."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    base = [f"w{rng.randrange(10_000)}" for _ in range(200)]
    texts = []
    for _ in range(600):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    count, low = Counter(i for pair in links for i in pair), _components(len(texts), links)
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (low[i], count[i]) for i in range(len(texts))}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 12))
    rows = [list(map(float, base[i % 40] + rng.standard_normal(12) * 0.15 * (i % 3))) for i in range(200)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0], [2.0, 4.0], []]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, n_links int")
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(i, j) for i in range(200) for j in range(i) if near[i, j]] + [(204, 205)]
    count, low = Counter(i for pair in links for i in pair), _components(207, links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(vectors).collect()}
    assert got == {i: (count[i], low[i], low[i] == i) for i in range(207)}
    assert vector_links(vectors.limit(0)).count() == 0


def test_every_two_vectors_meet_once_on_few_copies(spark):
    vectors = spark.range(40).selectExpr("id - 20 as key", "1L as copies", "array(1D, 2D) as vector")
    groups = _groups(80)
    met = Counter()
    for (first, second), part in _meetings(vectors, groups).toPandas().groupby(["first", "second"]):
        sides = [part.loc[part["own"] == group, "key"] for group in (first, second)]
        met.update({(a, b) if a < b else (b, a) for a in sides[0] for b in sides[1] if a != b})
    assert len(met) == 40 * 39 / 2 and set(met.values()) == {1}
    # 500,000 vectors of 64 numbers: each is sent to a few tasks only.
    assert _meetings(vectors, _groups(500_000 * 64)).count() <= 10 * vectors.count()


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    piece = lambda size: "".join(rng.choice("abcdé ") for _ in range(size))
    shared = [piece(n) for n in (30, 55, 120)]
    texts = [None, "", "x" * 90, "ab" * 40, piece(19)]
    texts += [piece(rng.randint(0, 80)) + rng.choice(shared)[rng.randint(0, 20) :] + piece(rng.randint(0, 200)) for _ in range(60)]
    texts.append(texts[-1])
    length, data = 20, [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for place, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected[place] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length).collect()}
    assert got == expected
    assert without_repeats(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, sf_mid):
    scores = {r.doc_id: r for r in toxicity_scores(spark, sf_mid).collect()}
    labels = [(scores[r.doc_id].predicted, r.toxic) for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect() if scores[r.doc_id].held_out]
    assert sum(p == t for p, t in labels) / len(labels) > 0.9
    assert all(0 <= r.score <= 1 for r in scores.values())


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels).score(["a", None]).tolist() == [1.0, 1.0]
    assert fit_toxicity(docs, labels.limit(0)).score(["a"]).tolist() == [0.0]
