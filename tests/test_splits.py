"""Split laws: exact sizes, class balance, reproducibility, independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from labelscope.operators.split import holdout_split, stratified_kfold


def _cases(spark, n=2003):
    # Made-up keys and labels for the test.
    return spark.createDataFrame([(i * 7 + 3, int(i % 3 == 0)) for i in range(n)], "k long, y int")


def test_holdout_sizes_and_determinism(spark):
    df = _cases(spark)
    a = holdout_split(df, "k", "y", 10)
    assert a.filter(F.col("dataset") == "test").count() == math.ceil(0.2 * df.count())
    b = holdout_split(df.repartition(13), "k", "y", 10)
    assert sorted(a.collect()) == sorted(b.collect())
    c = holdout_split(df, "k", "y", 11)
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_holdout_balance(spark):
    df = _cases(spark)
    s = holdout_split(df, "k", "y", 10, stratify=True)
    assert s.filter(F.col("dataset") == "test").count() == math.ceil(0.2 * df.count())
    for r in s.groupBy("y").agg(F.count("*").alias("n"), F.count_if(F.col("dataset") == "test").alias("t")).collect():
        assert abs(r.t - 0.2 * r.n) < 1


def test_kfold_balance_and_partitioning(spark):
    df = _cases(spark)
    f = stratified_kfold(df, "k", "y", 10, 4)
    sizes = f.groupBy("y", "fold").count().collect()
    for cls in (0, 1):
        counts = [r["count"] for r in sizes if r.y == cls]
        assert len(counts) == 4 and max(counts) - min(counts) <= 1
    g = stratified_kfold(df.repartition(5), "k", "y", 10, 4)
    assert sorted(f.collect()) == sorted(g.collect())


def test_sizes_with_equal_rows_and_few_rows(spark):
    for rows in ([(1, 0)] * 50, [(i // 5, i % 2) for i in range(103)], [(None, None)] * 3 + [(1, 0)] * 7, [(1, 1)], []):
        df = spark.createDataFrame(rows, "k long, y int")
        test = holdout_split(df, "k", "y", 10).where("dataset = 'test'")
        assert test.count() == math.ceil(round(0.2 * len(rows), 9))
        folds = stratified_kfold(df, "k", "y", 10, 4).groupBy("y", "fold").count().collect()
        for label in {r.y for r in folds}:
            sizes = [r["count"] for r in folds if r.y == label]
            assert max(sizes) - min(sizes + [0] * (len(sizes) < 4)) <= 1


def test_rows_stay_where_they_are(spark):
    split = holdout_split(_cases(spark), "k", "y", 10, stratify=True)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()


def test_only_keys_are_read_to_split(spark):
    unread = F.raise_error(F.lit("this column isn't needed")).cast("double")
    df = spark.range(500).select("id", (F.col("id") % 2).cast("int").alias("y"), unread.alias("x"))
    found = holdout_split(df, "id", "y", 10).groupBy("dataset").count().collect()
    assert {r["dataset"]: r["count"] for r in found} == {"test": 100, "train": 400}
