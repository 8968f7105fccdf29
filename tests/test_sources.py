"""Readers, writers and declarations on files the tests write themselves."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.sources import catalog, files


def _write_text(path: str, text: str, encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_typed_scan_turns_bad_numbers_into_null(spark):
    folder = tempfile.mkdtemp(prefix="autolake-csv-")
    path = os.path.join(folder, "co2.csv")
    _write_text(path, "NoLigne,Marque / Modele,Bonus / Malus,Rejets CO2 g/km,Cout energie\n"
                      "1,NORVEA Brisa,+650€,175,739€\n2,SARRENT,-,n.c.,n/a\n3,KESTRA X,0€,,842€\n")
    schema = T.StructType([
        T.StructField("noligne", T.LongType()), T.StructField("marque_modele", T.StringType()),
        T.StructField("bonus_malus", T.StringType()), T.StructField("rejets_co2", T.IntegerType()),
        T.StructField("cout_energie", T.StringType()),
    ])
    rows = files.csv_scan_typed(spark, path, schema).orderBy("noligne").collect()
    assert [r.rejets_co2 for r in rows] == [175, None, None]
    assert rows[1].bonus_malus == "-"


def test_inferred_scan_and_latin1(spark):
    folder = tempfile.mkdtemp(prefix="autolake-csv-")
    path = os.path.join(folder, "cat.csv")
    _write_text(path, "marque,nom,puissance,prix\nVoltane,Faro,133,38450\nQuintal,Féminin,449,58850\n", "latin-1")
    df = files.csv_scan_inferred(spark, path, encoding="ISO-8859-1")
    assert dict(df.dtypes)["puissance"] == "int"
    assert sorted(r.nom for r in df.collect()) == ["Faro", "Féminin"]


def test_csv_sink_keeps_spaces_and_single_file(spark):
    folder = tempfile.mkdtemp(prefix="autolake-sink-")
    df = spark.createDataFrame([(" padded ", 1), (None, 2)], "t string, n int")
    files.csv_sink(df, os.path.join(folder, "out"), single_file=True)
    parts = [f for f in os.listdir(os.path.join(folder, "out")) if f.endswith(".csv")]
    assert len(parts) == 1
    back = spark.read.csv(os.path.join(folder, "out"), header=True, schema="t string, n int")
    assert sorted((r.n, r.t) for r in back.collect()) == [(1, " padded "), (2, None)]


def test_documents_round_trip_as_text(spark):
    folder = tempfile.mkdtemp(prefix="autolake-docs-")
    # made-up client documents: one field holds a number in one document and text in another
    _write_text(os.path.join(folder, "a.json"), '{"age": 34, "sexe": "F"}\n{"age": "?", "sexe": "M"}\n')
    docs = files.document_scan(spark, folder, ["age", "sexe"])
    assert sorted(r.age for r in docs.collect()) == ["34", "?"]
    files.document_load(docs, os.path.join(folder, "copy"), mode="overwrite")
    files.document_load(docs, os.path.join(folder, "copy"), mode="append")
    assert files.document_scan(spark, os.path.join(folder, "copy"), ["age", "sexe"]).count() == 4


def test_external_text_table_binds_by_position_without_header_skip(spark):
    folder = tempfile.mkdtemp(prefix="autolake-ext-")
    _write_text(os.path.join(folder, "reg.csv"), "immatriculation,marque,puissance\nAB-123-CD,Voltane,109\n")
    schema = T.StructType([T.StructField("plate", T.StringType()), T.StructField("brand", T.StringType()),
                           T.StructField("power", T.IntegerType())])
    table = catalog.external_text_table(spark, "reg_test", schema, folder, skip_header=False)
    rows = sorted((r.plate, r.brand, r.power) for r in table.collect())
    assert rows == [("AB-123-CD", "Voltane", 109), ("immatriculation", "marque", None)]
    again = catalog.external_text_table(spark, "reg_test", schema, folder, skip_header=True)
    assert again.count() == 1


def test_view_replace_and_table_replace(spark):
    catalog.table_replace(spark, "replace_test", T.StructType([T.StructField("x", T.IntegerType())]))
    assert spark.table("replace_test").count() == 0
    spark.sql("INSERT INTO replace_test VALUES (1), (2)")
    view = catalog.view_replace(spark, "replace_view", "SELECT x * 10 AS y FROM replace_test")
    assert sorted(r.y for r in view.collect()) == [10, 20]
    catalog.table_replace(spark, "replace_test", T.StructType([T.StructField("x", T.IntegerType())]))
    assert spark.table("replace_test").count() == 0


def test_managed_table_is_replaced_while_earlier_rows_stay_readable(spark):
    catalog.table_replace(spark, "loaded_twice", spark.range(1).schema)
    first = catalog.managed_table_load(spark.range(3), "loaded_twice")
    catalog.managed_table_load(spark.range(5).withColumn("more", F.lit("x")), "loaded_twice")
    assert first.count() == 3
    assert spark.table("loaded_twice").columns == ["id", "more"] and spark.table("loaded_twice").count() == 5
