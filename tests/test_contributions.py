"""Likelihood-ratio tests of features against fits by hand."""

from __future__ import annotations

import numpy as np
import pytest
from labelscope.plans import exams
from labelscope.plans.contributions import feature_contributions


def log_likelihood(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p), rcond=None)[0]
    return float(y @ (x @ beta) - np.logaddexp(0, x @ beta).sum())


def test_exams_equal_fits_by_hand(spark, small):
    design = exams.encoded_exams_drop_first(spark, small).toPandas()
    y, names = design["disease"].to_numpy(), [c for c in design.columns if c not in ("exam_id", "disease")]
    x = {c: design[c].to_numpy(float) for c in names}
    ones = np.ones(len(y))
    full = log_likelihood(np.column_stack([ones, *x.values()]), y)
    found = {r.feature: r for r in feature_contributions(spark, small).collect()}
    assert set(found) == set(exams.EXAM_FEATURES)
    for feature, r in found.items():
        left = [c for c in names if c != feature and not c.startswith(f"{feature}_")]
        statistic = 2 * (full - log_likelihood(np.column_stack([ones, *[x[c] for c in left]]), y))
        assert r.dof == len(names) - len(left) and r.statistic == pytest.approx(statistic, rel=1e-4, abs=1e-3)
        assert r.p_bon == pytest.approx(min(1, 13 * r.p), abs=1e-4) and r.significant == ("Yes" if r.p_bon < 0.05 else "No")
