"""Near-duplicate documents: a Jaccard join of their word shingles by chosen paths.

A run sends every document down a path of tokens sampled from its shingle set; documents that follow
the same path share all its tokens. A bucket of documents that is still large is split again by a
further sampled token, small ones and those that stay large are compared by brute force. Similar documents part ways at each
step with a small chance only, and enough independent runs bring the recall to its target.

Before that, a few short runs compare every document with one representative of its bucket. That already
connects most copies, however many there are, and buckets whose documents are all connected need no
further look.

Runs find which documents belong together. Within each such group the exact shingle sets are then
compared, so every reported link has the similarity asked for and none inside a group is lost.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.components import connected_components
from autolake.llm.hashing import mix, shingle_set
from autolake.llm.tables import saved
from autolake.operators.skew import possible_partners
from autolake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Chance that a pair at the least similarity is found, also where its path has all ``MAX_DEPTH`` tokens.
RECALL = 0.999
#: Buckets of more than ``SMALL`` documents are split on, until their paths have ``MAX_DEPTH`` tokens.
SMALL = 256
MAX_DEPTH = 6
#: Runs in which documents are compared with the representative of their bucket only.
FIRST_RUNS = 4
#: Larger buckets and groups are compared in blocks of so many documents, each block with every other.
BLOCK = 1024
#: Groups of up to so many documents are compared in one go with others, about so many documents at a time.
PACK = 256

_SAMPLES = 128
_SALTS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = 512


def path_runs(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs until a pair of the least similarity has met with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**MAX_DEPTH))


def sampled_tokens(shingles: np.ndarray) -> np.ndarray:
    """One token of the set for each of many random orders; two sets agree in a place as often as they overlap."""
    lowest = np.full(_SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), _STEP):
        np.minimum(lowest, (shingles[at : at + _STEP, None] * _SALTS).min(axis=0), out=lowest)
    return lowest


def _sketches(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """Per document a key of its shingle set, the set's size, the first token of each run, and a byte per sampled token."""

    @F.pandas_udf("set_key bigint, shingles int, tokens array<bigint>, signature binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            tokens = sampled_tokens(shingles)
            key = int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None
            rows.append((key, len(shingles), tokens[:runs].view(np.int64), mix(tokens).astype(np.uint8).tobytes()))
        frame = pd.DataFrame(rows, columns=["set_key", "shingles", "tokens", "signature"])
        return frame.astype({"set_key": "Int64"})

    return saved(docs.select("doc_id", "row_key", sketch("text").alias("sketch")).select("doc_id", "row_key", "sketch.*"), "sketches")


def _least_agreeing(similarity: float) -> float:
    """Sampled tokens that sets of the least similarity have in common, all but surely."""
    return (similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / _SAMPLES)) * _SAMPLES


def _near_representatives(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges between sets and the first set of their bucket, for the buckets of a few runs."""
    least = _least_agreeing(similarity)

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        sides = [np.frombuffer(b"".join(side), np.uint8).reshape(-1, _SAMPLES) for side in (left, right)]
        return pd.Series((sides[0] == sides[1]).sum(axis=1) >= least)

    tokens = F.slice("tokens", 1, FIRST_RUNS)
    members = sets.select("set_key", "signature", F.posexplode(tokens).alias("run", "token")).withColumn("path", F.xxhash64("run", "token"))
    first = members.groupBy("path").agg(F.count("*").alias("n"), F.min(F.struct("set_key", "signature")).alias("first")).where("n > 1")
    pairs = members.join(first, "path").where("set_key <> first.set_key")
    return pairs.where(alike("signature", "first.signature")).select(F.col("set_key").alias("a"), F.col("first.set_key").alias("b")).distinct()


def _buckets(sets: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Buckets (``path``, ``set_key``, ``part``) to compare by brute force; any two sets of a path share a part.

    Buckets whose sets all have the same root in ``roots`` (``set_key``, ``root``) are left out, as those are connected
    already. A set without a root there is its own.
    """
    tokens = sets.select("set_key", "tokens")
    tokens = tokens.join(roots, "set_key", "left") if roots else tokens.withColumn("root", F.lit(None).cast("long"))
    tokens = tokens.select("set_key", F.coalesce("root", "set_key").alias("root"), F.posexplode("tokens").alias("run", "token"))
    members = saved(tokens.select("set_key", "root", F.xxhash64("run", "token").alias("path")), "paths")
    ready = []
    for depth in range(1, MAX_DEPTH + 1):
        sizes = members.groupBy("path").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("content"),
            F.min("root").alias("low"), F.max("root").alias("high"),
        )
        sizes = saved(sizes.where("low <> high").drop("low", "high"), "sizes")
        small = F.col("n") <= SMALL if depth < MAX_DEPTH else F.lit(True)
        # The same documents often meet again in other runs. Comparing them once is enough, but each run splits them its own way.
        compared = sizes.where(small).groupBy("content", "n").agg(F.min("path").alias("path")).select("path", "n")
        ready.append(members.join(compared, "path"))
        if depth == MAX_DEPTH or sizes.where(~small).isEmpty():
            break
        place = F.pmod(F.xxhash64("path", F.lit("place")), F.lit(_SAMPLES)).cast("int") + 1
        token = F.expr("substring(signature, place, 1)")
        members = saved(
            members.join(sizes.where(~small).select("path"), "path").join(sets.select("set_key", "signature"), "set_key").withColumn("place", place)
            .select("set_key", "root", F.xxhash64("path", "place", token).alias("path")),
            "paths",
        )
    buckets = reduce(DataFrame.unionByName, ready)
    # A part of a large bucket holds two of its blocks, so that every block meets every other.
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("set_key", "path"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: (other != own) | (blocks == 1))
    parts = F.transform(others, lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return buckets.select("path", "set_key", F.explode(parts).alias("part"))


def _alike(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges that connect the sets of each bucket whose signatures are close to the similarity asked for."""
    least = _least_agreeing(similarity)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["path", "part"], kind="stable")
        keys = frame["set_key"].to_numpy()
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(-1, _SAMPLES)
        fresh = np.flatnonzero((frame[["path", "part"]].diff() != 0).any(axis=1).to_numpy())
        counts = np.diff([*fresh, len(frame)])
        found = []
        for size in np.unique(counts[counts > 1]):
            starts = fresh[counts == size]
            for chunk in np.array_split(starts, math.ceil(len(starts) * size * size / 2**20)):
                rows = chunk[:, None] + np.arange(size)
                agreeing = np.zeros((len(chunk), size, size), np.uint8)
                for sample in np.ascontiguousarray(np.moveaxis(signatures[rows], 2, 0)):
                    agreeing += sample[:, :, None] == sample[:, None]
                label = _lowest_reachable(agreeing >= least, np.broadcast_to(np.arange(size), rows.shape))
                found.append(np.stack([keys[rows], np.take_along_axis(keys[rows], label, 1)], 2).reshape(-1, 2))
        edges = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(edges[edges[:, 0] != edges[:, 1]], columns=["a", "b"])

    packs = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8) * 8
    rows = buckets.join(sets.select("set_key", "signature"), "set_key").withColumn("pack", F.pmod(F.xxhash64("path", "part"), F.lit(packs)))
    return rows.groupBy("pack").applyInPandas(compare, "a bigint, b bigint")


def _lowest_reachable(linked: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each row of each matrix of links, the lowest label that links lead to."""
    while True:
        lower = np.where(linked, label[..., None, :], np.iinfo(np.int64).max).min(axis=-1)
        lower = np.minimum(lower, label)
        if (lower == label).all():
            return label
        label = lower


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    total = np.zeros((len(left), len(right)), np.float32)
    values = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(np.unique(values[0]), np.unique(values[1]), assume_unique=True)
    places = [np.searchsorted(shared, v) for v in values]
    known = [p < len(shared) for p in places]
    for k in known, :
        for side in (0, 1):
            k[side][k[side]] = shared[places[side][k[side]]] == values[side][k[side]]
    width = 4096
    for low in range(0, len(shared), width):
        tables = []
        for side, size in ((0, len(left)), (1, len(right))):
            here = known[side] & (places[side] >= low) & (places[side] < low + width)
            table = np.zeros((size, min(width, len(shared) - low)), np.float32)
            table[rows[side][here], places[side][here] - low] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def _packed(groups: DataFrame) -> DataFrame:
    """``groups`` (``root``, ``n``, one row per set) with the ``pack`` in which a group is handed to a task.

    Handing over a group takes longer than comparing a few sets, so small groups go together. Larger ones go alone.
    """
    packs = groups.count() // PACK + 1
    return groups.withColumn("pack", F.when(F.col("n") <= PACK, F.pmod(F.xxhash64("root"), F.lit(packs))).otherwise(F.col("root")))


def _exact_links(groups: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links inside groups (``root``, ``n``, ``set_key``, ``copies``, ``row_key``): per set their number and the lowest set they lead to."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("set_key").sort_values(["root", "set_key"])
        within = frame["first"].iloc[0] == frame["second"].iloc[0]
        in_first = (frame["block"] == frame["first"]).to_numpy()
        keys, copies, texts = (frame[column].to_numpy() for column in ("set_key", "copies", "text"))
        links, lowest = np.zeros(len(frame), np.int64), keys.copy()
        for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(frame["root"])) + 1):
            sides = [rows] if within else [rows[in_first[rows]], rows[~in_first[rows]]]
            sets = [[shingle_set(text, words) for text in texts[side]] for side in sides]
            sizes = [np.array([len(s) for s in side], np.float64) for side in (sets[0], sets[-1])]
            both = _common(sets[0], sets[-1])
            linked = both >= similarity * (sizes[0][:, None] + sizes[1] - both) - 1e-6
            if within:
                np.fill_diagonal(linked, False)
                full = linked
            else:
                rows, (n, m) = np.concatenate(sides), linked.shape
                full = np.zeros((n + m, n + m), bool)
                full[:n, n:], full[n:, :n] = linked, linked.T
            links[rows] = full @ copies[rows]
            lowest[rows] = keys[rows][_lowest_reachable(full, np.arange(len(rows)))]
        return pd.DataFrame({"set_key": keys, "links": links, "lowest": lowest})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = _packed(groups).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")),
    )
    # Most documents are in no group, and their texts are left out before they are shuffled.
    texts = possible_partners(docs.select("row_key", "text"), "row_key", groups, "row_key")
    cells = dealt.join(texts, "row_key").select("pack", "root", "block", "set_key", "copies", "text", F.explode(pairs).alias("cell"))
    cells = cells.select("pack", "cell.first", "cell.second", "root", "block", "set_key", "copies", "text")
    return cells.groupBy("pack", "first", "second").applyInPandas(compare, "set_key bigint, links bigint, lowest bigint")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``, which only repeated rows have in common."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Class of each document and its number of near-duplicates.

    Two documents are linked if their sets of runs of ``words`` words have at least the Jaccard
    ``similarity``; a class holds all that links lead to. Returns one row per row of ``docs``:
    ``doc_id``, ``class_id`` (lowest id in the class), ``n_links``, and ``kept``, true for one
    document of each class (and its repeated rows). ``row_key`` tells rows apart, see
    ``with_row_key``. Texts without words, null ones too, are linked with nothing. Shorter texts than
    ``words`` words are linked only with texts of the same words.

    Counting the links of a group of n different near-duplicates takes n * n comparisons, spread over
    the cluster in blocks; equal texts count once.
    """
    docs = with_row_key(docs)
    rows = _sketches(docs, words, path_runs(similarity))
    sets = saved(
        rows.where("set_key is not null").groupBy("set_key").agg(
            F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("first_doc"),
            F.first("tokens").alias("tokens"), F.first("signature").alias("signature"),
        ),
        "sets",
    )
    near = saved(_near_representatives(sets, similarity), "near")
    known = connected_components(near).withColumnRenamed("node", "set_key")
    groups = connected_components(near.union(_alike(_buckets(sets, known), sets, similarity)))
    groups = groups.union(groups.select("root", "root").distinct())
    members = groups.join(groups.groupBy("root").agg(F.count("*").alias("n")), "root").withColumnRenamed("node", "set_key")
    members = saved(members.join(sets.select("set_key", "copies", "first_doc.row_key"), "set_key"), "members")
    links = saved(_exact_links(members, docs, words, similarity), "links")
    classes = connected_components(links.select(F.col("set_key").alias("a"), F.col("lowest").alias("b")))
    counted = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    placed = (
        sets.select("set_key", "copies", "first_doc")
        .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").join(counted, "set_key", "left")
        .select("set_key", "first_doc", F.coalesce("root", "set_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    firsts = placed.groupBy("root").agg(F.min("first_doc").alias("first"))
    placed = saved(placed.join(firsts, "root").select("set_key", "n_links", "first"), "classes")
    return rows.select("doc_id", "row_key", "set_key").join(placed, "set_key", "left").select(
        "doc_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("row_key") == F.col("first.row_key"), F.lit(True)).alias("kept"), "row_key",
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("row_key")
