"""Languages of held-out documents, and of odd texts that are made up for the test."""

import pytest
from pyspark.sql import functions as F

from autolake.llm.languages import document_languages, fit_languages, language, letter_runs
from autolake.sources.tables import read_table


def test_held_out_documents(spark, sf_mid):
    truth = read_table(spark, sf_mid, "documents").where(F.length("text") >= 40).select("doc_id", "lang")
    rows = document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_words_then_shorter_runs(spark):
    learned = [("one", "sun moon star moon"), ("one", "moonlight"), ("two", "soleil lune étoile"), (None, "lune lune"), ("two", None), ("one", "")]
    model = fit_languages(spark.createDataFrame(learned, "lang string, text string"))
    assert model.languages == ["one", "two"]
    assert letter_runs("sun", 3) == ["<su", "sun", "un>"]
    texts = {"Moon!": "one", "LUNE": "two", "starlight": "one", "toile": "two", "漢字": None, "12 _ !": "und", "": "und", None: "und"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, lang_pred string")
    rows = {row.doc_id: row.found for row in docs.select("doc_id", language("text", model).alias("found")).collect()}
    for i, (text, lang) in enumerate(texts.items()):
        assert rows[i].lang_pred == lang or (lang is None and rows[i].lang_pred in model.languages)
        assert rows[i] == rows[i + len(texts)]
        assert (rows[i].score == 0) == (lang == "und")
    assert model.predict("moon " * 300_000)[0] == "one"


@pytest.mark.parametrize("rows", [[], [(None, "text"), ("one", None), ("one", "1 2 3")]])
def test_nothing_to_learn_from(spark, rows):
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.predict("some words") == ("und", 0.0)
