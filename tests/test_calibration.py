"""Calibration deciles against their reference SQL."""

from __future__ import annotations

import pytest

from labelscope.plans.predictions import CALIBRATION_SQL, prediction_calibration
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_calibration_matches_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(prediction_calibration(spark, data).toPandas(), duckdb_frame(CALIBRATION_SQL, data), rel=1e-9, abs_=1e-12)
