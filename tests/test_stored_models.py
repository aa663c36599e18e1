"""Every job over stored classifiers on two exams whose results are worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from labelscope.operators import blocks
from labelscope.plans import networks
from labelscope.sources.tables import FEATURE_CATALOG, HEART_EXAMS, NETWORK_PARAMS

# Made-up exams: the first is healthy with cp 1, the second diseased with cp 4; they are 1 and 3 years old.
FEATURES = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal")
QUANTITATIVE = ("age", "trestbps", "chol", "thalach", "oldpeak", "ca")
# A logistic model, and a network with one tanh unit.
PARAMS = [(1, 1, 0, "age", 0.5, "sigmoid"), (1, 1, 0, "cp_4", -2.0, "sigmoid"), (1, 1, 0, "bias", 0.25, "sigmoid"),
          (2, 1, 0, "age", 0.3, "tanh"), (2, 1, 0, "bias", -0.1, "tanh"), (2, 2, 0, "u0", 1.5, "sigmoid")]
CASES = [(1.0, 0.0, 0), (3.0, 1.0, 1)]  # age, indicator of cp 4, disease


def sigmoid(z):
    return 1 / (1 + math.exp(-z))


def scores(p):
    """Per model the scores of both cases, from a dict of weights."""
    return {1: [sigmoid(p[1, 1, "age"] * a + p[1, 1, "cp_4"] * c + p[1, 1, "bias"]) for a, c, _ in CASES],
            2: [sigmoid(p[2, 2, "u0"] * math.tanh(p[2, 1, "age"] * a + p[2, 1, "bias"])) for a, c, _ in CASES]}


def costs(p):
    return {m: -sum(math.log(s if y else 1 - s) for s, (_, _, y) in zip(own, CASES)) / 2 for m, own in scores(p).items()}


def gradients(p, penalty):
    out = {k: penalty * w / 2 if k[2] != "bias" else 0.0 for k, w in p.items()}
    found = scores(p)
    for i, (a, c, y) in enumerate(CASES):
        d = (found[1][i] - y) / 2
        for name, x in (("age", a), ("cp_4", c), ("bias", 1.0)):
            out[1, 1, name] += d * x
        u, d = math.tanh(p[2, 1, "age"] * a + p[2, 1, "bias"]), (found[2][i] - y) / 2
        out[2, 2, "u0"] += d * u
        inner = d * p[2, 2, "u0"] * (1 - u * u)
        out[2, 1, "age"] += inner * a
        out[2, 1, "bias"] += inner
    return out


@pytest.fixture(scope="module")
def two_exams(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exams"))
    same = dict.fromkeys(FEATURES, 1.0) | {"ca": "0.0", "thal": "3.0"}
    rows = [same | {"exam_id": i, "site": "s", "examined_at": None, "received_at": None, "source_file": "f", "age": a,
                    "cp": 4.0 if c else 1.0, "num": float(3 * y)} for i, (a, c, y) in enumerate(CASES)]
    catalog = [(f, i + 1, "quantitative" if f in QUANTITATIVE else "categorical", f, "?" if f in ("ca", "thal") else None)
               for i, f in enumerate(FEATURES)] + [("num", 14, "outcome", "severity", None)]
    for name, own, schema in (("heart_exams", [[r[f.name] for f in HEART_EXAMS] for r in rows], HEART_EXAMS),
                              ("feature_catalog", catalog, FEATURE_CATALOG), ("network_params", PARAMS, NETWORK_PARAMS)):
        spark.createDataFrame(own, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def weights():
    return {(m, layer, name): w for m, layer, _, name, w, _ in PARAMS}


def test_scores_and_predictions(spark, two_exams, weights):
    want = scores(weights)
    assert {(r.model_id, r.exam_id): r.score for r in networks.score_exams(spark, two_exams).collect()} == {
        (m, i): pytest.approx(s, rel=1e-12) for m, own in want.items() for i, s in enumerate(own)}
    for r in networks.predict_exams(spark, two_exams).collect():
        assert r.predicted == (want[r.model_id][r.exam_id] > 0.5) and r.disease == CASES[r.exam_id][2]


def test_loss_and_gradient(spark, two_exams, weights):
    for r in networks.network_loss(spark, two_exams).collect():
        penalty = sum(w * w for (m, _, name), w in weights.items() if m == r.model_id and name != "bias") / 4
        assert (r.m, r.cost, r.penalty, r.loss) == (2, *[pytest.approx(v, rel=1e-12) for v in (
            costs(weights)[r.model_id], penalty, costs(weights)[r.model_id] + penalty)])
    found = {(r.model_id, r.layer, r.input): r.grad for r in networks.network_gradient(spark, two_exams).collect()}
    assert found == {k: pytest.approx(v, rel=1e-10, abs=1e-14) for k, v in gradients(weights, 1.0).items()}


def test_further_training(spark, two_exams, weights):
    trace, now = {}, dict(weights)
    for step in range(20):
        if step == 5:
            after_five = dict(now)
        trace[step] = costs(now)
        grad = gradients(now, 0.0)
        now = {k: w - networks.FIT_ALPHA * grad[k] for k, w in now.items()}
    found = {(r.model_id, r.layer, r.input): r.weight for r in networks.fit_network(spark, two_exams).collect()}
    assert found == {k: pytest.approx(v, rel=1e-12) for k, v in after_five.items()}
    found = {(r.model_id, r.iteration): r.cost for r in networks.fit_network_cost_trace(spark, two_exams).collect()}
    assert found == {(m, i): pytest.approx(trace[i][m], rel=1e-12) for m in (1, 2) for i in range(5)}
    for r in networks.fit_logistic_gd(spark, two_exams).collect():
        assert r.model_id == 1 and r.cost == pytest.approx(trace[19][1], rel=1e-12)
        assert r.weight == pytest.approx(now[1, 1, r.input], rel=1e-12)


def test_blocks_are_bounded_and_rows_stay(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 300)
    design = spark.range(1_000).selectExpr("id as x", "id % 2 as y", "id % 3 as f").repartition(3)
    made = blocks.design_blocks(design, ["x"], "y", "f", intercept=True)
    found = made.glom().collect()
    made.unpersist()
    assert len(found) == 3 and max(len(b.y) for part in found for b in part) == 100
    rows = sorted((x, y, g) for part in found for b in part for x, y, g in zip(b.X[:, 1], b.y, b.g))
    assert rows == [(i, i % 2, i % 3) for i in range(1_000)]


def test_kept_columns_are_small_and_exact():
    values = np.resize([-0.731, 1.367, np.nan], 30_000)  # such as a scaled indicator, with missing values
    different, codes = blocks.packed(pa.array(values))
    np.testing.assert_array_equal(different[codes], values)
    assert codes.nbytes + different.nbytes < values.nbytes / 7
    kept, codes = blocks.packed(pa.array(np.arange(70_000.0)))
    assert codes is None and len(kept) == 70_000
