"""Standardisation: (x - mean) / (sample std + 1e-9), fitted on training rows only.

Statistics are one global aggregate (partial sums per task, merged once), so
fitting never shuffles case rows.  The epsilon is added to the standard
deviation, not the variance, so a constant column scales to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = 1e-9


def scaler_stats(df: DataFrame, features: list[str], by: list[str] = ()) -> DataFrame:
    """(by..., feature, n, mean, std) with the n - 1 standard deviation (NULL when n < 2)."""
    by = list(by)
    long = df.select(*by, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(by, list(features), "feature", "x")
    return (long.groupBy(*by, "feature")
            .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std")))


def fold_scaler_stats(df: DataFrame, features: list[str], fold_col: str = "fold", n_folds: int = 4) -> DataFrame:
    """(fold, feature, n_train, mean, std): statistics of the rows outside each fold.

    Each row is counted once for each of the other folds (a streaming explode
    before a partial aggregation), so the validation rows of fold k never
    enter fold k's statistics.
    """
    others = F.filter(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda k: k != F.col(fold_col))
    train = df.select(F.explode(others).alias("_train_fold"), *[F.col(c).cast("double").alias(c) for c in features])
    stats = scaler_stats(train, features, by=["_train_fold"])
    return stats.select(F.col("_train_fold").cast("int").alias("fold"), "feature",
                        F.col("n").alias("n_train"), "mean", "std")


def collect_stats(stats: DataFrame, by: list[str] = ()) -> dict:
    """Fitted scaler state as a driver dict: one entry per (group, feature), a bounded result."""
    rows = stats.collect()
    return {tuple(r[b] for b in by) + (r.feature,): (r.mean, r.std) for r in rows}


def standardize(df: DataFrame, features: list[str], stats: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Scale ``features`` of any table by fitted (feature, mean, std) statistics."""
    fitted = collect_stats(stats)
    cols = []
    for c in df.columns:
        if c in features:
            mean, std = fitted[(c,)]
            if mean is None or std is None:
                cols.append(F.lit(None).cast("double").alias(c))
            else:
                cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(std + EPSILON)).alias(c))
        elif not keep or c in keep:
            cols.append(F.col(c))
    return df.select(*cols)
