"""Folding and setting aside registration lines, all made up for the test."""

import re

from pyspark.sql import functions as F

from autolake.plans import registrations
from autolake.plans.lake import REGISTRATION_SCHEMA


def _lines(spark):
    line = lambda plate, price: (plate, "Voltane", "Eon", 90, "courte", 5, 5, "bleu", "false", price)
    header = tuple(f.name if f.dataType.simpleString() == "string" else None for f in REGISTRATION_SCHEMA.fields)
    rows = [header] * 2 + [line("A", 1)] * 3 + [line("B", 1), line("B", 2), line("B", 2), line("C", 1)] + [line(None, 1)] * 2 + [line("", 1), line(None, 2)]
    return spark.createDataFrame(rows, REGISTRATION_SCHEMA)


def test_lines_of_frequent_plates_are_sorted_out_alike(spark, monkeypatch):
    found = []
    for frequent in ({}, {"A": 2, "B": 2}):
        monkeypatch.setattr(registrations, "heavy_keys", lambda *_, frequent=frequent: frequent)
        found.append({(r.immatriculation, r.prix, r.copies, r.reason) for r in registrations.sorted_out(_lines(spark)).collect()})
    assert found[0] == found[1] == {
        ("immatriculation", None, 2, "header_line"), ("A", 1, 3, None), ("B", 1, 1, "conflicting_plate"), ("B", 2, 2, "conflicting_plate"),
        ("C", 1, 1, None), (None, 1, 2, "missing_plate"), (None, 2, 1, "missing_plate"), ("", 1, 1, "missing_plate"),
    }


def test_lines_with_a_plate_are_shuffled_once(spark, capsys):
    registrations.sorted_out(_lines(spark).where("immatriculation is not null")).explain()
    plan = capsys.readouterr().out
    # Lines without a plate are folded in a shuffle of their own.
    assert plan.count("Exchange hashpartitioning(__home") == 1 and plan.count("Exchange") <= 2 and "Join" not in plan


def test_columns_that_are_not_asked_for_are_compared_but_not_shuffled(spark, capsys):
    line = lambda plate, longueur, couleur, price=1: (plate, "Voltane", "Eon", 90, longueur, 5, 5, couleur, None, price)
    # D and E differ only in where a value is missing, F only in a column that is left out, G not at all.
    rows = [line("D", "x", None), line("D", None, "x"), line("E", None, None), line("E", None, ""), line("F", "x", "y"), line("F", "x", "z"), line("G", None, "x"), line("G", None, "x"), line("H", "x", "y", None)]
    lines = _lines(spark).union(spark.createDataFrame(rows, REGISTRATION_SCHEMA))
    few = registrations.sorted_out(lines, ["prix", "marque"])
    assert few.columns == ["prix", "marque", "copies", "reason"]
    assert sorted(map(str, few.collect())) == sorted(map(str, registrations.sorted_out(lines).select(few.columns).collect()))
    capsys.readouterr()
    registrations.sorted_out(lines.where("immatriculation is not null"), ["prix", "marque"]).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any(re.search("couleur|longueur|puissance", columns) for columns in shuffled)


def test_vehicles_are_gone_through_once_for_brands_and_their_total(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        seen.add(1)
        return value

    vehicles = spark.createDataFrame([("Voltane", 10), ("voltane", 20), ("Orba", 30)], "marque string, prix int").repartition(1)
    catalogue = spark.createDataFrame([("Voltane",)], "marque string")
    co2 = spark.createDataFrame([], "noligne int, marque_modele string, bonus_malus string, rejets_co2 string, cout_energie string")
    found = registrations.fleet(vehicles.withColumn("marque", counted("marque")), catalogue, co2).collect()
    assert {(row.marque, row.vehicles, row.mean_prix) for row in found} == {("VOLTANE", 2, 15.0), ("ORBA", 1, 30.0)}
    assert seen.value == 3
