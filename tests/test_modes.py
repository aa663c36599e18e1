"""Modes from a summary and its candidates equal a full count."""

from __future__ import annotations

import random

import pytest

from labelscope.operators import prepare
from labelscope.operators.prepare import column_modes, counted_modes
from labelscope.plans.exams import exam_preparation


@pytest.mark.parametrize("partitions", [1, 9])
def test_equals_the_full_count(spark, partitions, monkeypatch):
    rng = random.Random(partitions)
    n = 3_000
    columns = {
        "tied": [float(i % 4) for i in range(n)], "distinct": [float(i) for i in range(n)],
        "skewed": [rng.choice([0.0, -0.0, 7.5]) if rng.random() < 0.3 else rng.random() for _ in range(n)],
        "rare": [1.0] * 50 + [float(i) for i in range(n - 50)],  # its mode has fewer rows than a summary has to name
        "some": [None if i % 3 else float(i % 5) for i in range(n)], "none": [None] * n, "same": [-0.0] * n}
    rows = list(zip(*columns.values()))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(partitions)
    want = {tuple(r) for r in counted_modes(frame, list(columns)).collect()}
    full = []
    monkeypatch.setattr(prepare, "counted_modes", lambda df, rest, by=(): full.extend(rest) or counted_modes(df, rest, by))
    assert {tuple(r) for r in column_modes(frame, list(columns)).collect()} == want
    assert full == ["distinct", "rare", "none"]
    assert column_modes(frame.where("false"), list(columns)).collect() == []


def test_distinct_records_are_read_by_column(spark, small):
    distinct = exam_preparation(spark, small).deduplicated
    assert distinct.select("age").inputFiles()  # files that are read by column
