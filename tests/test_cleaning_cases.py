"""Client cleaning on hand-made documents covering each rule and the odd spellings."""

from __future__ import annotations

from autolake.plans import clients

COLUMNS = "doc_id string, source_file string, age string, sexe string, taux string, situationfamiliale string, " \
          "nbenfantsacharge string, deuxiemevoiture string, immatriculation string"

# Made-up client documents; "e\u0301" is an e followed by a combining accent (decomposed form).
DOCS = [
    ("d01", "a", "34", "F", "500", "En Couple", "1", "false", "AB-123-CD"),      # kept
    ("d02", "a", "", "F", "500", "En Couple", "1", "false", "AB-123-CD"),        # empty age
    ("d03", "b", "34", "F", "500", "En Couple", "1", "false", None),             # missing plate
    ("d04", "a", "NaN", "F", "500", "En Couple", "1", "false", "AB-123-CD"),     # NaN
    ("d05", "a", "-1", "M", "500", "En Couple", "1", "false", "AB-123-CD"),      # negative
    ("d06", "a", "34.5", "N/D", "500", "En Couple", "1", "false", "AB-123-CD"),  # sex sentinel
    ("d07", "a", "34", " ", "500", "Seule", "2.0", "true", "AB-123-CD"),         # lone space: kept, NULL sex
    ("d08", "a", "34", "Homme", "500", "?", "0", "false", "AB-123-CD"),          # status sentinel
    ("d09", "b", "34", "Fe\u0301minin", "500", "Seul(e)", "0", "?", "AB-123-CD"),  # second-car sentinel
    ("d10", "b", "46.5", "Masculin", "1.2e3", "Marié(e)", "3", "N/D", "ab 123 cd"),  # kept
]


def test_clean_quarantine_and_funnel(spark):
    docs = spark.createDataFrame(DOCS, COLUMNS)
    kept = {r.doc_id: r for r in clients.clean(docs).collect()}
    assert sorted(kept) == ["d01", "d07", "d10"]
    assert (kept["d07"].sexe, kept["d07"].situationfamiliale, kept["d07"].nbenfantsacharge) == (None, "Seul(e)", 2)
    assert (kept["d10"].age, kept["d10"].sexe, kept["d10"].taux, kept["d10"].situationfamiliale) == (46, "H", 1200.0, "En Couple")
    reasons = {r.doc_id: r.reason for r in clients.quarantine(docs).collect()}
    assert reasons == {
        "d02": "missing_field", "d03": "missing_field", "d04": "bad_number", "d05": "bad_number",
        "d06": "sex_sentinel", "d08": "status_sentinel", "d09": "second_car_sentinel",
    }
    funnel = [r.rows for r in clients.funnel(docs).orderBy("stage_no").collect()]
    assert funnel == [10, 8, 6, 5, 4, 3]
    assert funnel == sorted(funnel, reverse=True)


def test_value_counts_keep_exact_spellings(spark):
    docs = spark.createDataFrame(DOCS, COLUMNS)
    counts = {(r.column_name, r.value): r.n for r in clients.client_value_counts(docs).collect()}
    assert counts[("sexe", "F")] == 4
    assert counts[("sexe", "Fe\u0301minin")] == 1 and counts[("sexe", " ")] == 1
    assert ("sexe", "F\u00e9minin") not in counts
    assert ("sexe", None) not in counts
