"""Profiles of a case table: value frequencies, class frequencies and histograms.

Every profile first counts rows per (feature, value) with one shuffle and a
map-side partial count, so the later steps work on distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.operators.hypothesis import class_counts

N_BINS = 20


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, value, n, share): rows per distinct value of each column, values as doubles."""
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], list(columns), "feature", "value"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("feature"))
    return counts.select("feature", "value", "n", (F.col("n") / total).alias("share"))


def class_frequencies(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """(feature, label, level, n, freq): share of each level within each class; absent levels give no row."""
    counts = class_counts(df, label, features)
    long = (counts.select("feature", "value", F.explode(F.array(
        F.struct(F.lit(0).alias("cls"), F.col("n0").alias("n")),
        F.struct(F.lit(1).alias("cls"), F.col("n1").alias("n")))).alias("c"))
        .select("feature", F.col("c.cls").alias(label), F.col("value").alias("level"), F.col("c.n").cast("long").alias("n"))
        .filter(F.col("n") > 0))
    total = F.sum("n").over(Window.partitionBy("feature", label))
    return long.withColumn("freq", F.col("n") / total)


def level_mismatches(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """(feature, level, n_class0, n_class1) for levels that occur in only one class."""
    counts = class_counts(df, label, features)
    return (counts.filter((F.col("n0") == 0) != (F.col("n1") == 0))
            .select("feature", F.col("value").alias("level"),
                    F.col("n0").cast("long").alias("n_class0"), F.col("n1").cast("long").alias("n_class1")))


def _histogram_from_counts(counts: DataFrame, keys: list[str], n_bins: int) -> DataFrame:
    """Equal-width bins over each group's [min, max] from (keys..., value, n) counts."""
    stats = counts.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                      F.sum("n").alias("rows"))
    const = F.col("lo") == F.col("hi")
    stats = (stats.withColumn("lo", F.when(const, F.col("lo") - 0.5).otherwise(F.col("lo")))
             .withColumn("hi", F.when(const, F.col("hi") + 0.5).otherwise(F.col("hi")))
             .withColumn("width", (F.col("hi") - F.col("lo")) / float(n_bins))
             .withColumn("edges", F.transform(F.sequence(F.lit(1), F.lit(n_bins - 1)),
                                              lambda i: F.col("lo") + i.cast("double") * F.col("width"))))
    # The bin of a value is the number of inner edges at or below it: edges are
    # lo + i * width, the last bin is closed at hi.
    binned = (counts.join(stats, keys, "inner")
              .withColumn("bin", F.size(F.filter(F.col("edges"), lambda e: e <= F.col("value"))))
              .groupBy(*keys, "bin").agg(F.sum("n").alias("n")))
    bins = stats.select(*keys, "lo", "hi", "width", "rows",
                        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    lower = F.col("lo") + F.col("bin").cast("double") * F.col("width")
    upper = F.when(F.col("bin") == n_bins - 1, F.col("hi")).otherwise(
        F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("width"))
    out = bins.join(binned, keys + ["bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rows")
    return (out.withColumn("density", F.col("n") / (F.col("rows").cast("double") * (F.col("upper") - F.col("lower"))))
            .drop("rows"))


def histogram(df: DataFrame, features: list[str], n_bins: int = N_BINS) -> DataFrame:
    """(feature, bin, lower, upper, n, density) over all rows; empty bins included."""
    counts = (df.select(*[F.col(c).cast("double").alias(c) for c in features])
              .unpivot([], list(features), "feature", "value")
              .filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    return _histogram_from_counts(counts, ["feature"], n_bins)


def class_histogram(df: DataFrame, label: str, features: list[str], n_bins: int = N_BINS) -> DataFrame:
    """(feature, label, bin, lower, upper, n, density): each class binned over its own range."""
    counts = (df.select(label, *[F.col(c).cast("double").alias(c) for c in features])
              .unpivot([label], list(features), "feature", "value")
              .filter(F.col("value").isNotNull() & F.col(label).isNotNull())
              .groupBy("feature", label, "value").agg(F.count(F.lit(1)).alias("n")))
    return _histogram_from_counts(counts, ["feature", label], n_bins)
