"""Language of a text, word by word, with a fall back to ever shorter runs of letters.

A known word adds the logarithm of its frequency in each language. An unknown word is looked at through its
runs of letters, from the longest down to single ones: the first length of which any run is known decides.
Words count by themselves, so mixed texts go to the language of most of their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.tables import saved
from autolake.llm.toxicity import is_held_out
from autolake.sources.tables import read_table

#: Documents of each language that are learned from, at most (about: they are drawn by a hash of their text).
MAX_LEARNED = 5_000
#: Languages that are told apart, at most: the most frequent ones.
MAX_LANGUAGES = 1_000
#: Known words, and known runs of letters, at most: the most frequent ones. Together they bound the model.
MAX_WORDS = 200_000
MAX_RUNS = 100_000
#: Letters in the longest runs. The start and the end of a word count as letters.
LONGEST_RUN = 5
#: What is predicted for texts without letters.
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")
_REMEMBERED = 200_000


def words_of(text: str | None) -> list[str]:
    """Runs of letters of any script, in lower case."""
    return _WORD.findall((text or "").lower())


def letter_runs(word: str, size: int) -> list[str]:
    """Runs of ``size`` letters of a word with its ends marked; single letters come without the marks."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[at : at + size] for at in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of runs of letters."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    runs: dict[str, int]
    run_scores: np.ndarray
    _unknown: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_unknown": {}}

    def _fall_back(self, word: str) -> np.ndarray:
        scores = self._unknown.get(word)
        if scores is None:
            scores = np.zeros(len(self.languages))
            for size in range(min(LONGEST_RUN, len(word) + 2), 0, -1):
                known = [self.runs[run] for run in letter_runs(word, size) if run in self.runs]
                if known:
                    scores = self.run_scores[known].mean(axis=0)
                    break
            if len(self._unknown) >= _REMEMBERED:
                self._unknown.clear()
            self._unknown[word] = scores
        return scores

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood, which counts words as partly dependent."""
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        places = np.fromiter((self.words.get(word, -1) for word in words), np.int64, len(words))
        total = self.word_scores[places[places >= 0]].sum(axis=0, dtype=np.float64)
        for at in np.flatnonzero(places < 0).tolist():
            total = total + self._fall_back(words[at])
        share = np.exp((total - total.max()) / np.sqrt(len(words)))
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _counted(texts: DataFrame) -> DataFrame:
    """How often each word stands in the texts of each language, added up before it is shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                counts = Counter()
                for text in own["text"]:
                    counts.update(words_of(text))
                if counts:
                    yield pd.DataFrame({"lang": lang, "word": list(counts.keys()), "n": list(counts.values())})

    return texts.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _scores(counts: DataFrame, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The ``most`` frequent terms of ``counts`` and the log frequency of each per language."""
    sums = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    terms = counts.groupBy("size", "term").agg(F.sum("n").alias("n"), *sums)
    frame = terms.orderBy(F.desc("n"), "term").limit(most).toPandas()
    totals = counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).toPandas().pivot(index="size", columns="lang", values="n")
    totals = totals.reindex(columns=languages).fillna(0).loc[frame["size"]].to_numpy(np.float64)
    seen = frame[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64)
    return dict(zip(frame["term"], range(len(frame)), strict=True)), np.log((seen + 0.5) / (totals + 1)).astype(np.float32)


def fit_languages(docs: DataFrame, max_learned: int = MAX_LEARNED) -> LanguageModel:
    """Learn from the documents of ``docs`` that have a ``text`` and a ``lang``.

    At most about ``max_learned`` different texts of each language are used; equal texts count once. Without any
    such document, every text is undetermined.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.coalesce(F.col("text"), F.lit("")) != ""))
    known = known.select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    chance = F.pmod("key", F.lit(1_000_000)) / 1e6
    drawn = known.join(F.broadcast(sizes), "lang").where(chance < F.lit(max_learned) / F.col("n"))
    texts = saved(drawn.groupBy("lang", "key").agg(F.first("text").alias("text")), "languages")
    counts = saved(_counted(texts), "words")
    languages = [row.lang for row in counts.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    words, word_scores = _scores(counts.select("lang", F.lit(0).alias("size"), F.col("word").alias("term"), "n"), languages, MAX_WORDS)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = Counter()
            for lang, word, n in frame.itertuples(index=False):
                for size in range(1, LONGEST_RUN + 1):
                    for run in letter_runs(word, size):
                        runs[lang, size, run] += n
            rows = [(*key, n) for key, n in runs.items()]
            yield pd.DataFrame(rows, columns=["lang", "size", "term", "n"])

    runs = counts.mapInPandas(cut, "lang string, size int, term string, n long").groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))
    return LanguageModel(languages, words, word_scores, *_scores(saved(runs, "letters"), languages, MAX_RUNS))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Language of a text column under ``model``, as a struct of ``lang_pred`` and ``score`` (0 to 1).

    Null and empty texts, and texts without a letter, are undetermined with a score of 0. Texts are read whole;
    repeated rows get equal results.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), language("text", model).alias("found")).select("doc_id", "held_out", "found.*")
