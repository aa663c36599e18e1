"""Validation at new sites against one preparation and fit by hand for each site."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from labelscope.plans import exams
from labelscope.plans.new_sites import  validate_exam_sites, validate_sites
from labelscope.roles import FeatureRoles
from tests.oracle import duckdb_frame

SITE_SQL = "lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g'))"


def by_hand(train: pd.DataFrame, test: pd.DataFrame, roles_of: dict, outcome: str) -> dict:
    """Metrics of ``test`` rows by a model of the ``train`` rows; both are deduplicated and have missing values."""
    modes = {c: train[c].mode().min() for c in train}
    train, test = train.fillna(modes), test.fillna(modes)

    def design(rows):
        columns = [np.ones(len(rows))]
        for c, role in roles_of.items():
            columns += [rows[c] == level for level in sorted(set(train[c]))[1:]] if role == "categorical" else [rows[c]]
        return np.column_stack(columns).astype(float)

    x, y, beta = design(train), (train[outcome] != 0).to_numpy(float), 0
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p), rcond=None)[0]
    score, sick = 1 / (1 + np.exp(-design(test) @ beta)), (test[outcome] != 0).to_numpy()
    above = np.sign(score[sick][:, None] - score[~sick]) / 2 + 0.5
    return {"n_train": len(train), "n_test": len(test), "tp": int((score[sick] > 0.5).sum()), "fp": int((score[~sick] > 0.5).sum()),
            "pos": int(sick.sum()), "score_auc": above.mean() if above.size else None, "near": int((abs(score - 0.5) < 1e-3).sum())}


def assert_metrics(r, want):
    assert (r.n_train, r.n_test, r.tp + r.fn) == (want["n_train"], want["n_test"], want["pos"])
    assert abs(r.tp - want["tp"]) <= want["near"] and abs(r.fp - want["fp"]) <= want["near"]
    assert r.acc == pytest.approx((r.tp + r.tn) / r.n_test)
    assert r.score_auc == (None if want["score_auc"] is None else pytest.approx(want["score_auc"], abs=1e-6))


def test_exams_equal_fits_by_hand(spark, odd):
    found = {r.site: r for r in validate_exam_sites(spark, odd).collect()}
    sites = duckdb_frame(f"SELECT {SITE_SQL} AS site, count(*) AS n FROM heart_exams GROUP BY 1 ORDER BY n DESC, site", odd)["site"]
    assert set(found) == set(sites)
    roles_of = {c: "quantitative" if c in exams.EXAM_QUANTITATIVE else "categorical" for c in exams.EXAM_FEATURES}
    for site in (sites[0], sites[20], sites[36]):
        def side(sign):
            part = f"FROM (SELECT * FROM heart_exams WHERE {SITE_SQL} {sign} '{site}') AS part"
            return duckdb_frame(exams.DEDUPLICATED_EXAMS_SQL.replace("FROM heart_exams", part), odd).drop(columns="exam_id").astype(float)

        assert_metrics(found[site], by_hand(side("<>"), side("="), roles_of, "num"))


ROLES = FeatureRoles(key="id", label="sick", outcome="num", quantitative=("x",), categorical=("c",), features=("c", "x"))
SCHEMA = "id long, place string, c double, x double, num double"


def test_shared_records_unseen_levels_and_missing_values(spark):
    rng = np.random.RandomState(4)  # made-up records
    rows = [("ab"[i % 2], float(rng.randint(3)), round(float(rng.randn()), 2), float(rng.randint(3))) for i in range(160)]
    rows += [("b", *r[1:]) for r in rows[:40:2]]  # records that both sites sent
    rows += [("a", None, 0.5, None), ("b", 1.0, None, 2.0), (None, 1.0, 0.3, 0.0)]
    rows += [(place, level, 0.1 * i, float(i % 2)) for place, level in (("a", 9.0), ("b", -1.0)) for i in range(4)]
    frame = pd.DataFrame(rows, columns=["place", "c", "x", "num"])
    found = {r.place: r for r in validate_sites(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA), ROLES, "place").collect()}
    assert set(found) == {"a", "b", None}
    for place, r in found.items():
        own = frame["place"].isna() if place is None else frame["place"] == place
        train, test = (frame[part].drop(columns="place").drop_duplicates() for part in (~own, own))
        assert_metrics(r, by_hand(train, test, {"c": "categorical", "x": "quantitative"}, "num"))


def test_sites_without_a_model(spark):
    one = [(i, "a", 1.0, float(i), float(i % 2)) for i in range(6)]
    r, = validate_sites(spark.createDataFrame(one, SCHEMA), ROLES, "place").collect()
    assert (r.place, r.n_train, r.n_test) == ("a", 0, 6) and set(r[3:]) == {None}
    apart = one + [(10 + i, "b", 1.0, float(i), float(i > 2)) for i in range(6)]  # x separates the classes of b
    found = {r.place: r for r in validate_sites(spark.createDataFrame(apart, SCHEMA), ROLES, "place").collect()}
    assert found["a"].n_test == 6 and found["a"].acc is None and found["b"].acc is not None
    assert validate_sites(spark.createDataFrame([], SCHEMA), ROLES, "place").count() == 0
