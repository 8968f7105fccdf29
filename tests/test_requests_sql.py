"""Request parsing against reference SQL, plus hand-made bodies covering the odd cases."""

from __future__ import annotations

import datetime as dt

import pytest

from autolake.plans import requests
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (requests.run_parse_score_requests, requests.PARSE_SCORE_REQUESTS_SQL),
    (requests.run_request_rejects, requests.REQUEST_REJECTS_SQL),
], ids=["parse", "rejects"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


def test_hand_made_bodies(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Bodies made up for the test.
    rows = [
        (1, t, '{"age":"42","sexe":"M","taux":"407","situationfamiliale":"En Couple","nbenfantsacharge":"2","deuxiemevoiture":"true"}'),
        (2, t, '{"age":18, "sexe":"F", "taux":6.5e2, "situationfam":"C\\u00e9libataire", "nbenfantsacharge":1, "deuxiemevo":"false", "source":"x"}'),
        (3, t, '{"age":"1e3","sexe":" F","taux":"abc","nbenfantsacharge":"","deuxiemevoiture":"on"}'),
        (4, t, '{"age":"42","sexe'),
        (5, t, None),
        (6, t, "{}"),
        (7, t, "[1, 2]"),
        (8, t, '{"age":"4"} x'),
        (1, t, '{"age":"42","sexe":"M","taux":"407","situationfamiliale":"En Couple","nbenfantsacharge":"2","deuxiemevoiture":"true"}'),
    ]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    out = {r.request_id: r for r in requests.parse(requests.distinct_requests(df)).collect()}
    assert len(out) == 8
    assert (out[1].age, out[1].sexe, out[1].taux, out[1].deuxiemevoiture, out[1].malformed) == (42.0, "M", 407.0, "true", False)
    assert (out[2].age, out[2].taux, out[2].situationfamiliale, out[2].deuxiemevoiture) == (18.0, 650.0, "Célibataire", "false")
    assert (out[3].age, out[3].sexe, out[3].taux, out[3].nbenfantsacharge, out[3].situationfamiliale) == (None, " F", None, None, None)
    assert out[4].malformed and out[5].malformed and out[7].malformed and out[8].malformed
    assert out[4].age is None and out[7].sexe is None
    assert not out[6].malformed and out[6].age is None
    reasons = {r.request_id: r.reason for r in requests.rejects(requests.parse(requests.distinct_requests(df))).collect()}
    assert reasons == {3: "second_car", 4: "malformed", 5: "malformed", 6: "second_car", 7: "malformed", 8: "malformed"}
