"""Client files with added columns, broken lines and quoted line breaks, all made up for the test."""

import os
import tempfile

from autolake.plans import intake
from autolake.session import published

FIRST = 'doc_id,age,immatriculation\n1,34, AB \n2,"a ""note"", on\ntwo lines",\n3,40\n4,1,X,more\n,,\n'
SECOND = "doc_id,origine,age,immatriculation\n5,there,20,CD\n6,there,21\n"


def _write(name, text):
    path = os.path.join(tempfile.mkdtemp(prefix="autolake-intake-"), name)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def _rows(spark, name):
    fields = ("source_file", "doc_id", "origine", "age", "immatriculation", intake.BROKEN)
    return sorted((tuple(row) for row in intake.documents(spark, fields, name).collect()), key=str)


def test_each_file_is_loaded_once(spark):
    name = "documents_of_the_test"
    assert _rows(spark, name) == []
    assert intake.load_files(spark, {"a.csv": _write("a.csv", FIRST)}, collection=name) == ["a.csv"]
    first = [
        ("a.csv", "1", None, "34", " AB ", None), ("a.csv", "2", None, 'a "note", on\ntwo lines', None, None),
        ("a.csv", None, None, None, None, "3,40"), ("a.csv", None, None, None, None, "4,1,X,more"), ("a.csv", None, None, None, None, None),
    ]
    assert _rows(spark, name) == sorted(first, key=str)
    files = {"a.csv": _write("again.csv", FIRST), "b.csv": _write("b.csv", SECOND)}
    assert intake.load_files(spark, files, collection=name) == ["b.csv"]
    both = first + [("b.csv", "5", "there", "20", "CD", None), ("b.csv", None, None, None, None, "6,there,21")]
    assert _rows(spark, name) == sorted(both, key=str)
    assert intake.load_files(spark, files, collection=name) == []
    assert _rows(spark, name) == sorted(both, key=str)


def test_a_corrected_file_and_a_new_collection(spark):
    name = "corrected_documents"
    intake.load_files(spark, {"b.csv": _write("b.csv", SECOND)}, collection=name)
    earlier = intake.documents(spark, collection=name)
    assert intake.load_files(spark, {"b.csv": _write("b.csv", SECOND + "7,there,22,EF\n")}, collection=name) == ["b.csv"]
    assert len(_rows(spark, name)) == 5
    assert intake.load_files(spark, {"b.csv": _write("b.csv", SECOND)}, replace=True, collection=name) == ["b.csv"]
    assert len(_rows(spark, name)) == 2 and earlier.count() == 2


def test_what_a_failed_load_wrote_is_not_read(spark):
    name = "interrupted_documents"
    intake.load_files(spark, {"b.csv": _write("b.csv", SECOND)}, collection=name)
    left = spark.createDataFrame([("9",)], "doc_id string")
    intake.document_load(left, f"{published(spark, name)}/documents/unfinished")
    assert len(_rows(spark, name)) == 2


def test_files_without_rows(spark):
    assert intake.load_files(spark, {"c.csv": _write("c.csv", "doc_id,age\n")}, collection="no_rows") == ["c.csv"]
    assert _rows(spark, "no_rows") == []
