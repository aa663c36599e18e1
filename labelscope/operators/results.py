"""Analysis of the grid-search log: deduplicate, average over folds, rank, pivot.

Searches append each configuration's fold rows at once; a restarted search
appends some configurations again as exact copies, which are dropped on read.
Means are plain means of fold values, not metrics of pooled counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFIG = ["arch", "init", "alpha", "n_iter", "reg"]
METRICS = ["roc_auc", "sens", "spec", "acc"]
COUNTS = ["tn", "fp", "fn", "tp"]
VALIDATION = "val/test"

# Architecture labels of the search heatmap, in its column order.
HEATMAP_ARCHS = ("1", "1_1", "2_1", "4_1", "8_1", "16_1", "2_2_1", "2_4_1", "4_2_1", "4_4_1",
                 "8_4_1", "8_8_1", "16_8_1", "16_16_1")


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per distinct log row; NULL equals NULL and NaN equals NaN."""
    return log.distinct()


def mean_over_folds(log: DataFrame, keys: list[str] = ("search_id",)) -> DataFrame:
    """Mean validation metrics and counts per (search, configuration) over the deduplicated log."""
    keys = list(keys)
    val = dedup_log(log).filter(F.col("dataset") == VALIDATION)
    return (val.groupBy(*keys, *CONFIG)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.avg(c).alias(c) for c in METRICS],
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in COUNTS])
            .select(*keys, "arch", "init", "alpha", "n_iter", F.log10(F.col("n_iter").cast("double")).alias("log_n_iter"),
                    "reg", "n_rows", *METRICS, *COUNTS))


def diagnose_configs(log: DataFrame, keys: list[str] = ("search_id",), decimals: int = 6) -> DataFrame:
    """Per (search, configuration): signs of overfitting, divergence and models that learned nothing.

    ``gap`` is the mean training AUC minus the mean validation AUC.  NULL and
    NaN values take no part in means; a fit diverged when its cost isn't finite.
    """
    train = F.col("dataset") == "train"
    auc = F.when(~F.isnan("roc_auc"), F.col("roc_auc"))
    diverged = F.isnan("cost") | (F.abs("cost") == float("inf"))
    one_class = (F.col("tp") + F.col("fp") == 0) | (F.col("tn") + F.col("fn") == 0)
    return (dedup_log(log).groupBy(*keys, *CONFIG)
            .agg(F.avg(F.when(train, auc)).alias("train_auc"),
                 F.avg(F.when(F.col("dataset") == VALIDATION, auc)).alias("val_auc"),
                 F.count_if(train).alias("n_train"), F.count_if(train & diverged).alias("n_diverged"),
                 F.count_if(train & one_class).alias("n_one_class"),
                 F.avg(F.when(train & ~diverged, F.col("cost"))).alias("mean_cost"))
            .select(*keys, *CONFIG, "train_auc", "val_auc", F.bround(F.col("train_auc") - F.col("val_auc"), decimals).alias("gap"),
                    "n_train", "n_diverged", "n_one_class", "mean_cost"))


def pivot_metric(means: DataFrame, metric: str = "roc_auc", archs=HEATMAP_ARCHS,
                 rows: list[str] = ("search_id", "init", "n_iter", "alpha", "reg")) -> DataFrame:
    """One row per (rows...) with one column arch_<label> per architecture, holding ``metric``.

    The architecture list is fixed, so the pivot needs no extra job to find
    its values; other architectures are left out.
    """
    rows = list(rows)
    kept = means.filter(F.col("arch").isin(list(archs)))
    wide = kept.groupBy(*rows).pivot("arch", list(archs)).agg(F.first(metric))
    return wide.select(*rows, *[F.col(f"`{a}`").alias(f"arch_{a}") for a in archs])


def arch_label(hidden: Column) -> Column:
    """Hidden sizes followed by the output unit, joined by '_': [] -> '1', [2, 2] -> '2_2_1'."""
    return F.array_join(F.concat(F.transform(hidden, lambda h: h.cast("string")), F.array(F.lit("1"))), "_")


def pending_configs(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Planned configurations not yet logged for every fold and dataset.

    A (fold, dataset) counts when the log holds a row for the configuration
    with fold in 0..n_folds-1 and dataset 'train' or 'val/test'; copies count
    once.  Returns (search_id, config_no, arch, n_logged) with n_logged < 2 * n_folds.
    """
    planned = configs.select("search_id", "config_no", arch_label(F.col("hidden")).alias("arch"),
                             "init", "alpha", "n_iter", "reg", "n_folds")
    logged = (log.filter(F.col("dataset").isin("train", VALIDATION))
              .select("search_id", *CONFIG, "fold", "dataset").distinct())
    joined = planned.join(logged, ["search_id", *CONFIG], "left")
    in_range = (F.col("fold") >= 0) & (F.col("fold") < F.col("n_folds"))
    counted = (joined.groupBy("search_id", "config_no", "arch", "n_folds")
               .agg(F.count(F.when(in_range, F.struct("fold", "dataset"))).alias("n_logged")))
    return (counted.filter(F.col("n_logged") < 2 * F.col("n_folds"))
            .select("search_id", "config_no", "arch", F.col("n_logged").cast("int").alias("n_logged")))


def top_configs(log: DataFrame, k: int = 5, decimals: int = 4) -> DataFrame:
    """Per search, the k configurations with the best mean validation AUC over folds.

    Ties are broken by the configuration columns; means are rounded half to
    even after ranking.  The window holds one search's configurations.
    """
    val = dedup_log(log).filter(F.col("dataset") == VALIDATION)
    means = val.groupBy("search_id", *CONFIG).agg(*[F.avg(c).alias(c) for c in METRICS])
    order = Window.partitionBy("search_id").orderBy(F.col("roc_auc").desc_nulls_last(), *[F.col(c).asc() for c in CONFIG])
    ranked = means.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("search_id", F.col("rank").cast("int").alias("rank"), *CONFIG,
                         *[F.bround(c, decimals).alias(c) for c in METRICS])
