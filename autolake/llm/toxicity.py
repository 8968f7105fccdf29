"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned first: word stems that occur in many different surroundings in toxic texts
and hardly at all in others. Counting surroundings instead of texts keeps the copies of one toxic
text from putting all its words on the list. Trees then weigh how dense lexicon words are, how close
they stand to a second person, capitals, punctuation and disguised spellings. The scores of labelled
texts that the trees did not see turn tree margins into probabilities.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.tables import saved
from autolake.llm.trees import TreeEnsemble
from autolake.sources.tables import read_table

#: Labelled texts used for fitting, at most (about: they are drawn by a hash of their id).
MAX_LABELLED = 20_000
#: Stems in the learned lexicon, at most, and the surroundings and odds that a stem needs.
LEXICON_SIZE = 2_000
MIN_SURROUNDINGS = 6
MIN_ODDS = 30.0
#: Scores from which a text counts as toxic.
THRESHOLD = 0.7

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)
_ADDRESS = re.compile(r"(?<!\w)(?:" + "|".join(SECOND_PERSON) + r")(?!\w)")
_NEAR = 40

#: Signs that stand in for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")

FEATURES = (
    "stems", "stem_density", "different_stems", "stem_weight", "near_second_person", "disguised_stems",
    "capitals", "punctuation", "exclamations", "digits", "disguise_rate", "log_length",
)

_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[ord(c) for c in "@$!*#"]] = 4
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "@$!*#"]] = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees and a calibration curve; scores texts without labels or other columns."""

    lexicon: dict[str, float]
    trees: TreeEnsemble | None
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, texts) -> np.ndarray:
        """A probability for each text; null counts as empty."""
        if self.trees is None:
            return np.full(len(texts), self.curve[1][0])
        return np.interp(self.trees.margin(text_features(texts, self.lexicon)), *self.curve)


def text_features(texts, lexicon: dict[str, float]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    finder = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        finder.add_word(stem, (stem, weight))
    if lexicon:
        finder.make_automaton()
    return np.array([_features(text or "", finder if lexicon else None) for text in texts], np.float64).reshape(-1, len(FEATURES))


def _hits(lowered: str, finder) -> dict[int, tuple[str, float]]:
    """The heaviest lexicon stem at each word start."""
    found: dict[int, tuple[str, float]] = {}
    for end, (stem, weight) in finder.iter(lowered) if finder else ():
        start = end - len(stem) + 1
        if (start == 0 or not lowered[start - 1].isalnum()) and found.get(start, ("", -1.0))[1] < weight:
            found[start] = (stem, weight)
    return found


def _features(text: str, finder) -> list[float]:
    kinds = _KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    counts = np.bincount(kinds, minlength=6)
    letters = kinds <= 2
    odd = (kinds[1:-1] >= 3) & (kinds[1:-1] <= 4) & letters[:-2] & letters[2:] & (kinds[:-2] > 0) & (kinds[2:] > 0)
    disguised = int(odd.sum())
    lowered = text.lower()
    hits = _hits(lowered, finder)
    near = sum(bool(_ADDRESS.search(lowered, max(0, at - _NEAR), at + _NEAR)) for at in hits)
    more = len(_hits(lowered.translate(_DISGUISE), finder)) - len(hits) if disguised else 0
    size = max(1, len(kinds))
    return [
        len(hits), 1000 * len(hits) / size, len({stem for stem, _ in hits.values()}), sum(w for _, w in hits.values()), near, more,
        counts[2] / size, (counts[4] + counts[5]) / size, text.count("!") / size, counts[3] / size, 1000 * disguised / size, math.log1p(size),
    ]


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Stems of four to eight letters and whole words, with the logarithm of their odds in toxic texts."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.struct(F.get("words", i - 1).alias("before"), F.get("words", i).alias("word")))
    # Saved, so that texts are split once and not again for every pair of words.
    split = saved(sample.select("toxic", words.alias("words")).where(F.size("words") > 1), "words")
    seen = saved(
        split.select("toxic", F.explode(pairs).alias("pair")).groupBy("pair.before", "pair.word")
        .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean")),
        "surroundings",
    )
    stems = F.array_distinct(F.concat(F.array("word"), F.transform(F.array(*map(F.lit, (4, 5, 6, 8))), lambda n: F.left("word", n))))
    by_stem = (
        seen.where(F.length("word") >= 4).select("toxic", (1 - F.col("clean")).alias("clean"), F.explode(stems).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total = seen.agg(F.sum("toxic"), F.sum(1 - F.col("clean"))).first()
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit((total[1] or 0) + 1) / F.lit((total[0] or 0) + 1)
    rows = (
        by_stem.where(F.col("toxic") >= MIN_SURROUNDINGS).withColumn("odds", odds).where(F.col("odds") >= MIN_ODDS)
        .orderBy(F.desc("toxic"), "stem").limit(LEXICON_SIZE).collect()
    )
    return {row.stem: math.log(row.odds) for row in rows}


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most about ``max_labelled`` labelled documents are used. Contradicting labels of one document
    count as toxic; null labels and ids are left out. Without documents of both kinds, every text
    gets the share of toxic ones (0 without any) as its score.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, marks.count()))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # The drawn labels are few (see max_labelled), so the documents need no shuffle to meet them.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    # Equal texts count once, so that copies do not outweigh the rest.
    sample = saved(texts.groupBy(F.xxhash64("text").alias("part")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")), "labelled")
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    flat = ToxicityModel({}, None, (np.array([0.0]), np.array([toxic / count if count else 0.0])))
    if toxic in (0, count):
        return flat
    lexicon = _learn_lexicon(sample)

    @F.pandas_udf("array<double>")
    def features(column: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(column, lexicon)), dtype=object)

    rows = saved(sample.select(F.pmod("part", F.lit(3)).alias("part"), F.col("toxic").cast("double").alias("label"), features("text").alias("values")), "features")
    seen, unseen = rows.where("part > 0"), rows.where("part = 0")
    if min(seen.select("label").distinct().count(), unseen.select("label").distinct().count()) < 2:
        seen = unseen = rows
    boosting = GBTClassifier(featuresCol="vector", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
    trees = TreeEnsemble.from_model(boosting.fit(seen.select("label", array_to_vector("values").alias("vector")).coalesce(4).cache()))

    @F.pandas_udf("double")
    def margin(values: pd.Series) -> pd.Series:
        return pd.Series(trees.margin(np.stack(values)) if len(values) else [])

    curve = IsotonicRegression(featuresCol="margin").fit(unseen.select("label", margin("values").alias("margin")))
    return ToxicityModel(lexicon, trees, (curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a text column under ``model``, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a third of all, by a checksum of the id; null ids too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
