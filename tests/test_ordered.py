"""Running totals and following rows against a plain loop, with groups that span partitions."""

from __future__ import annotations

import random

import pytest

from labelscope.operators.ordered import running_totals


def plain(rows, descending):
    out = set()
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: r[1], reverse=descending)
        n = m = 0
        for i, row in enumerate(own):
            after = own[i + 1] if i + 1 < len(own) else (None,) * 4
            out.add((*row, n, m, after[1], after[2]))
            n, m = n + row[2], m + row[3]
    return out


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("partitions, batch", [(1, 10_000), (7, 10_000), (40, 10_000), (5, 3)])
def test_equals_a_plain_loop(spark, descending, partitions, batch):
    rng = random.Random(partitions)
    rows = [("long", x / 4, rng.randint(0, 9), 1) for x in range(500)]
    rows += [(rng.choice("abc"), float(x), rng.randint(0, 9), 2) for x in range(60)] + [("one", 1.0, 5, 5), (None, 2.0, 5, 5)]
    rng.shuffle(rows)
    held = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(held, (partitions, batch, "false")):
            spark.conf.set(key, value)
        frame = spark.createDataFrame(rows, "k string, x double, n long, m int")
        found = running_totals(frame, ["k"], "x", ["n", "m"], ["x", "n"], descending)
        assert found.columns == ["k", "x", "n", "m", "before_n", "before_m", "next_x", "next_n"]
        assert {tuple(r) for r in found.collect()} == plain(rows, descending)
        sizes = found.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert max(sizes) <= 3 * len(rows) / partitions + 1
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)


def test_no_rows_and_no_keys(spark):
    frame = spark.createDataFrame([(3.0, 1), (1.0, 2), (2.0, 4)], "x double, n int")
    assert running_totals(frame.where("false"), [], "x", ["n"], ["n"]).collect() == []
    assert sorted(tuple(r) for r in running_totals(frame, [], "x", ["n"], ["n"]).collect()) == [
        (1.0, 2, 0, 4), (2.0, 4, 2, 1), (3.0, 1, 6, None)]
