"""Kendall tau-b against brute-force pair counting, with heavy ties and odd rows."""

from __future__ import annotations

import time

import numpy as np
import pytest

from labelscope.operators.correlation import kendall_matrix, kendall_matrix_approx, mask_correlations
from labelscope.operators import ranks
from labelscope.operators.kendall import cell_counts, kendall_table, pair_scores


def _tau_b(x, y):
    keep = ~(np.isnan(x) | np.isnan(y))
    x, y = x[keep], y[keep]
    n = len(x)
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    s = (dx * dy).sum() / 2
    p = n * (n - 1) / 2
    tx = ((dx == 0).sum() - n) / 2
    ty = ((dy == 0).sum() - n) / 2
    den = (p - tx) * (p - ty)
    return None if den <= 0 else s / np.sqrt(den)


def test_scores_equal_all_pairs_within_groups():
    rng = np.random.RandomState(1)
    x, y, w, g = (np.sort(rng.randint(0, 4, 80)) if k == 3 else rng.randint(0, 6, 80) for k in range(4))
    both = np.sign(x[:, None] - x) * np.sign(y[:, None] - y) * w[:, None] * w * (g[:, None] == g)
    s = pair_scores(g, x, y, w)
    for group in range(4):
        assert s[g == group].sum() == both[g == group].sum() / 2


def test_time_of_scores_grows_as_n_log_n():
    def seconds(n):
        rng = np.random.RandomState(2)
        x, y, ones = rng.permutation(n), rng.permutation(n), np.ones(n, np.int64)
        best = np.inf
        for _ in range(3):
            started = time.process_time()
            pair_scores(np.zeros(n, np.int64), x, y, ones)
            best = min(best, time.process_time() - started)
        return best
    assert seconds(320_000) < 3 * 16 * seconds(20_000)  # a quadratic count takes 256 times as long


def _made_up(spark, n=600):
    rng = np.random.RandomState(5)  # made-up columns for the test: ties, a constant and NULLs
    a = rng.randint(0, 3, n).astype(float)
    b = np.round(a + rng.randn(n), 1)
    c = rng.randn(n)
    const = np.ones(n)
    d = rng.randint(0, 50, n).astype(float)
    d[::37] = np.nan
    cols = {"a": a, "b": b, "c": c, "k": const, "d": d}
    rows = [tuple(None if np.isnan(cols[k][i]) else float(cols[k][i]) for k in cols) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{k} double" for k in cols)), cols


@pytest.mark.parametrize("buckets", [2, 4, 7, 64, 256])
def test_exact_kendall(spark, buckets):
    df, cols = _made_up(spark)
    got = kendall_matrix(df, list(cols), buckets=buckets).collect()
    for r in got:
        want = _tau_b(cols[r.feature_a], cols[r.feature_b])
        if want is None:
            assert r.corr is None
        else:
            assert r.corr == pytest.approx(want, abs=1e-12)


def test_approx_kendall_bound_and_shape(spark):
    df, cols = _made_up(spark)
    got = {(r.feature_a, r.feature_b): r.corr for r in kendall_matrix_approx(df, list(cols)).collect()}
    for (a, b), v in got.items():
        want = _tau_b(cols[a], cols[b])
        assert (v is None) == (want is None)
        if want is not None:
            assert abs(v - want) <= 0.01
            assert v == got[(b, a)]
        if a == b and want is not None:
            assert v == 1.0


def test_approx_kendall_with_more_values_than_buckets(spark):
    rng = np.random.RandomState(6)
    x = rng.randn(3_000)
    cols = {"x": x, "y": x + rng.randn(3_000), "z": (x > 0.5).astype(float)}
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*cols.values())], "x double, y double, z double")
    errors = [abs(r.corr - _tau_b(cols[r.feature_a], cols[r.feature_b])) for r in kendall_matrix_approx(df, list(cols), 256).collect()]
    assert 0 < max(errors) <= 0.01


def test_kendall_by_group(spark):
    df, cols = _made_up(spark)
    site = np.array(["s", "t", "s"] * 200)
    frame = df.rdd.zipWithIndex().map(lambda r: (str(site[r[1]]), *r[0])).toDF("site string, a double, b double, c double, k double, d double")
    frame = frame.union(spark.createDataFrame([("one", 1.0, 2.0, None, None, 3.0)], frame.schema))
    found = kendall_table(frame, list(cols), by="site").collect()
    assert len(found) == 3 * 25
    for r in found:
        own = site == r.by
        want = _tau_b(cols[r.feature_a][own], cols[r.feature_b][own]) if own.any() else None
        assert r.n == max(1, own.sum()) and (r.corr is None if want is None else r.corr == pytest.approx(want, abs=1e-12))
    assert kendall_table(frame.where("false"), list(cols), by="site").count() == 0


def test_mask(spark):
    df = spark.createDataFrame([("y", "cp_1", 0.3), ("cp_4", "cp_1", 0.5), ("cp_1", "y", 0.3), ("y", "y", 1.0)],
                               "feature_a string, feature_b string, corr double")
    got = {(r.feature_a, r.feature_b): r.corr
           for r in mask_correlations(df, ["y", "cp_1", "cp_4"], {"cp_1": "cp", "cp_4": "cp"}).collect()}
    assert got == {("y", "cp_1"): 0.0, ("cp_4", "cp_1"): 0.0, ("cp_1", "y"): 0.3, ("y", "y"): 0.0}


def test_ranks_in_place_equal_joined_ranks(spark, monkeypatch):
    rows = [("a", 1.0, 5.0), ("a", 1.0, None), ("a", 3.0, float("nan")), ("b", -0.0, 2.0), ("b", 0.0, 1.0),
            (None, 7.0, 1.0), (None, None, 2.0), ("c", None, None)]  # made-up rows
    df = spark.createDataFrame(rows, "place string, x double, y double")
    found = []
    for listed in (ranks.LISTED_VALUES, 5, 0):  # both columns in place, one, none
        monkeypatch.setattr(ranks, "LISTED_VALUES", listed)
        found.append(sorted(map(tuple, ranks.ranked_rows(df, ["x", "y"], "place").collect()), key=str))
    assert found[0] == found[1] == found[2]
    assert found[0] == sorted([("a", 3, 3, 2), ("a", 3, 3, None), ("a", 3, 6, None), ("b", 2, 3, 4), ("b", 2, 3, 2),
                               (None, 2, 2, 2), (None, 2, None, 4)], key=str)


def test_cells_are_counted_with_and_without_a_sort():
    cells = np.array([7, 0, 7, 3, 7])
    for n_cells in (8, 1_000):
        found, n = cell_counts(cells, n_cells)
        assert (found.tolist(), n.tolist()) == ([0, 3, 7], [1, 1, 3])
