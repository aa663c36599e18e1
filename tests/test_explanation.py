"""Mean scores with a feature held fixed, against scoring changed exams one setting at a time."""

from __future__ import annotations

import numpy as np
import pytest
from labelscope.plans import exams
from labelscope.plans.explanation import explain_classifiers, feature_points


def test_points_of_a_feature(spark):
    rng = np.random.RandomState(1)  # made-up values for the test
    values = rng.randint(0, 30, 101).astype(float)
    frame = spark.createDataFrame([(float(v), float(i % 3)) for i, v in enumerate(values)], "x double, level double")
    points = feature_points(frame, ["x"], ["level"])
    ordered = np.sort(values)
    want = {min(v for v in ordered if 100 * (ordered <= v).sum() >= q * len(ordered)) for q in range(10, 100, 10)}
    assert points == {"x": sorted(want), "level": [0.0, 1.0, 2.0]}
