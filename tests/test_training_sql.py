"""Segmentation inputs and the vocabulary against reference SQL."""

from __future__ import annotations

import pytest

from autolake.plans import training
from tests.oracle import assert_same_rows, duck

CASES = [
    (training.run_feature_variance, training.FEATURE_VARIANCE_SQL),
    (training.run_standardized_features, training.STANDARDIZED_FEATURES_SQL),
    (training.run_category_vocabulary, training.CATEGORY_VOCABULARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))
