"""Monthly drift against its reference SQL, and under copies and later re-sends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelscope.plans import exams
from labelscope.plans.deployment import FITTED_BEFORE
from labelscope.plans.drift import MONITOR_DRIFT_SQL, drift, first_by_month, monitor_drift
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    found, want = monitor_drift(spark, data).toPandas(), duckdb_frame(MONITOR_DRIFT_SQL, data)
    found["month"], want["month"] = found["month"].astype(str), want["month"].astype(str).str[:10]
    assert_same_rows(found, want, rel=1e-9, abs_=1.5e-6)


def test_copies_and_later_records_change_nothing(spark, small):
    roles, raw = exams.exam_roles(spark, small), exams.raw_exams(spark, small)
    later = raw.limit(500).withColumn("received_at", F.expr("received_at + interval 3 months")).withColumn("age", F.lit(1.0))

    def found(records):
        return drift(first_by_month(records, roles, FITTED_BEFORE), list(roles.clinical), list(roles.categorical)).collect()
    assert found(raw.union(raw.limit(700)).union(later)) == found(raw)


def test_sides_without_values_and_no_new_months(spark):
    rows = [(None, 1.0, None), (None, 2.0, None), ("2025-02-01", None, 1.0), ("2025-03-01", 2.0, 1.0)]
    cases = spark.createDataFrame(rows, "month string, a double, b double").withColumn("month", F.col("month").cast("date"))
    found = [(str(r.month), r.feature, r.n, r.missing_share, r.base_missing_share, r.distance) for r in drift(cases, ["a", "b"], ["b"]).collect()]
    assert found == [("2025-02-01", "a", 1, 1.0, 0.0, None), ("2025-02-01", "b", 1, 0.0, 1.0, None),
                     ("2025-03-01", "a", 1, 0.0, 0.0, 0.5), ("2025-03-01", "b", 1, 0.0, 1.0, None)]
    assert drift(cases.where("month is null"), ["a", "b"], ["b"]).collect() == []
