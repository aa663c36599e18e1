"""Scores from stored state: equal to a fit by hand, from a fresh session, record by record."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelscope.plans import exams
from labelscope.plans.deployment import FITTED_BEFORE, first_records, fit_classifier, load_classifier, score_new_exams, store_classifier
from labelscope.sources.published import newest
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module")
def scored(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("model"))
    return root, score_new_exams(spark, small, model_dir=root).toPandas().set_index("exam_id")


def _earlier_design(small):
    """The full-rank design of exams received before the cut, by DuckDB."""
    sql = exams.ENCODED_EXAMS_DROP_FIRST_SQL.replace(
        "FROM heart_exams", f"FROM (SELECT * FROM heart_exams WHERE received_at < TIMESTAMPTZ '{FITTED_BEFORE}')")
    return duckdb_frame(sql, small)


def test_scores_equal_a_fit_by_hand(spark, small, scored):
    design = _earlier_design(small)
    names = [c for c in design.columns if c not in ("exam_id", "disease")]
    x, y = np.column_stack([np.ones(len(design)), design[names]]).astype(float), design["disease"].to_numpy()
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    root, found = scored
    stored = {r.feature: r.coefficient for r in newest(spark, root).table(spark, "coefficients").collect()}
    assert np.allclose([stored[c] for c in ["intercept", *names]], beta, rtol=1e-5, atol=1e-7)

    new = duckdb_frame(f"""SELECT exam_id, min(received_at) >= TIMESTAMPTZ '{FITTED_BEFORE}' AS new FROM heart_exams
        WHERE {' AND '.join(exams._valid_sql(c) for c in exams.EXAM_TEXT_COLUMNS)} GROUP BY exam_id""", small)
    assert sorted(found.index) == sorted(new[new["new"]]["exam_id"])
    assert (found["predicted"] == (found["score"] > 0.5)).all() and found["score"].between(0, 1).all()


def test_a_fresh_session_scores_alike_and_record_by_record(spark, small, scored):
    root, found = scored
    session = spark.newSession()
    model = load_classifier(session, root)
    records = first_records(exams.raw_exams(session, small), exams.exam_roles(session, small), FITTED_BEFORE)
    some = records.where("exam_id % 7 = 0")
    again = model.score(some, ["exam_id"]).toPandas().set_index("exam_id")
    assert len(again) and (again["score"] == found.loc[again.index, "score"]).all()
    row = {c: None for c in exams.EXAM_FEATURES} | {"exam_id": 1, "cp": 99.0}  # a level that no exam had
    filled = {c: model.modes[c] for c in exams.EXAM_FEATURES} | {"exam_id": 1, "cp": 1.0}
    schema = "exam_id long, " + ", ".join(f"{c} double" for c in exams.EXAM_FEATURES)
    frame = session.createDataFrame([[r[c] for c in ["exam_id", *exams.EXAM_FEATURES]] for r in (row, filled)], schema)
    scores = [r.score for r in model.score(frame, ["exam_id"]).collect()]
    assert scores[0] == scores[1]  # the first level of a feature has no indicator, as has an unknown one


def test_separable_records_give_null_scores(spark, small, tmp_path):
    roles = exams.exam_roles(spark, small)
    records = exams.raw_exams(spark, small).withColumn("num", F.when(F.col("age") > 50, 1.0).otherwise(0.0))
    store_classifier(spark, str(tmp_path), fit_classifier(records, roles))
    found = load_classifier(spark, str(tmp_path)).score(first_records(records, roles, FITTED_BEFORE), ["exam_id"])
    assert found.where("score is not null or predicted is not null").count() == 0 < found.count()


def test_written_tables_read_back(spark, small, tmp_path):
    out = str(tmp_path / "tables")
    for write, table, sql in [(exams.write_prepared_exams, "prepared", exams.PREPARED_EXAMS_SQL),
                              (exams.write_exam_quarantine, "quarantine", exams.EXAM_QUARANTINE_SQL),
                              (exams.write_encoded_exams, "encoded", exams.ENCODED_EXAMS_SQL)]:
        returned = write(spark, small, out)
        stored = newest(spark, out).table(spark, table)
        assert stored.columns == returned.columns
        assert_same_rows(stored.toPandas(), duckdb_frame(sql, small), rel=1e-7, abs_=1e-9)
    levels = newest(spark, out).table(spark, "levels").collect()
    assert {f: tuple(sorted(r.level for r in levels if r.feature == f)) for f in exams.EXAM_LEVELS} == exams.EXAM_LEVELS
