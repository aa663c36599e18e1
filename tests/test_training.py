"""Restarts of the grid search, the rows a fit reads, and splits of repeated keys."""

from __future__ import annotations

from labelscope.operators.split import stratified_kfold


def test_folds_of_repeated_keys_ignore_row_order(spark):
    rows = [(i // 2, i % 3 == 0, float(i)) for i in range(600)]
    folds = [{(r.key, r.x): r.fold for r in stratified_kfold(
        spark.createDataFrame(own, "key long, label boolean, x double"), "key", "label", 10).collect()}
        for own in (rows, rows[::-1])]
    assert folds[0] == folds[1]
