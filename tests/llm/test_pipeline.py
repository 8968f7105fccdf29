"""Stages of the corpus pipeline on odd rows. Insults, keys and benchmark items are made up for the test."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LEAK = "the seven grey herons waited beside the frozen canal until somebody opened the old iron gate at noon"
KEY = "AKIA" + "Q7X2M9" * 4


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 1) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"word{i}" for i in range(40_000))
    texts = [None, "", "short", f"before {LEAK} after", f"token = {KEY} and more", long, long + " end", "short"]
    rows = [(i, text, None, "web", None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[1:3], SCHEMA)


def _ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_stages_are_in_order():
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near duplicates", "benchmark decontamination", "secrets", "encoding"]


def test_labels_of_one_kind_keep_the_corpus(spark, docs, tables):
    kept = pipeline.drop_toxic(spark, docs, tables)
    assert _ids(kept) == _ids(docs) and kept.columns == docs.columns


def test_one_document_of_each_group_stays(spark, docs, tables):
    kept = pipeline.drop_near_duplicates(spark, docs, tables)
    assert _ids(kept) == [0, 1, 2, 3, 4, 5] and kept.columns == docs.columns


def test_documents_with_benchmark_passages_go(spark, docs, tables):
    assert _ids(pipeline.drop_contaminated(spark, docs, tables)) == [0, 1, 1, 2, 2, 4, 5, 6, 7]


def test_secrets_are_replaced_and_lengths_follow(spark, docs, tables):
    rows = {row.doc_id: row for row in pipeline.redact_secrets(spark, docs, tables).collect()}
    assert KEY not in rows[4].text and rows[4].n_chars == len(rows[4].text)
    assert rows[3].text == f"before {LEAK} after" and rows[0].text is None


def test_all_documents_are_encoded(spark, docs, tables):
    rows = pipeline.encode(spark, docs, tables).collect()
    assert len(rows) == docs.count()
    assert {row.doc_id: row.n_tokens for row in rows if row.doc_id < 2} == {0: 0, 1: 0}


def test_empty_tables_pass_every_stage(spark, docs, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
