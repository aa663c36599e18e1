"""Jobs over the grid-search log and the planned search grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscope.operators import results
from labelscope.sources.tables import read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search log, read with its declared schema."""
    return read_table(spark, data_dir, "fold_results")


def dedup_fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.dedup_log(read_log(spark, data_dir))


def mean_over_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.mean_over_folds(read_log(spark, data_dir)).orderBy("search_id", *results.CONFIG)


def pivot_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    means = results.mean_over_folds(read_log(spark, data_dir))
    return results.pivot_metric(means).orderBy("search_id", "init", "n_iter", "alpha", "reg")


def pending_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_table(spark, data_dir, "search_configs")
    return results.pending_configs(configs, read_log(spark, data_dir)).orderBy("search_id", "config_no")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.top_configs(read_log(spark, data_dir)).orderBy("search_id", "rank")


def search_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations of every search with their training and validation AUC, diverged and one-class fits."""
    return results.diagnose_configs(read_log(spark, data_dir)).orderBy("search_id", *results.CONFIG)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests.

DEDUP_FOLD_RESULTS_SQL = "SELECT DISTINCT * FROM fold_results"

MEAN_OVER_FOLDS_SQL = """
WITH v AS (SELECT DISTINCT * FROM fold_results), w AS (SELECT * FROM v WHERE dataset = 'val/test')
SELECT search_id, arch, init, alpha, n_iter, log10(n_iter) AS log_n_iter, reg, CAST(count(*) AS BIGINT) AS n_rows,
       avg(roc_auc) AS roc_auc, avg(sens) AS sens, avg(spec) AS spec, avg(acc) AS acc,
       avg(tn) AS tn, avg(fp) AS fp, avg(fn) AS fn, avg(tp) AS tp
FROM w GROUP BY search_id, arch, init, alpha, n_iter, reg
ORDER BY search_id, arch, init, alpha, n_iter, reg"""

PIVOT_METRIC_SQL = f"""
WITH m AS ({MEAN_OVER_FOLDS_SQL})
SELECT search_id, init, n_iter, alpha, reg,
       {', '.join(f"max(roc_auc) FILTER (WHERE arch = '{a}') AS arch_{a}" for a in results.HEATMAP_ARCHS)}
FROM m WHERE arch IN ({', '.join(f"'{a}'" for a in results.HEATMAP_ARCHS)})
GROUP BY search_id, init, n_iter, alpha, reg ORDER BY search_id, init, n_iter, alpha, reg"""

PENDING_CONFIGS_SQL = """
WITH p AS (SELECT search_id, config_no, array_to_string(list_concat(list_transform(hidden, lambda h: CAST(h AS VARCHAR)), ['1']), '_') AS arch,
                  init, alpha, n_iter, reg, n_folds FROM search_configs),
l AS (SELECT DISTINCT search_id, arch, init, alpha, n_iter, reg, fold, dataset FROM fold_results
      WHERE dataset IN ('train', 'val/test'))
SELECT p.search_id, p.config_no, p.arch,
       CAST(count(l.fold) FILTER (WHERE l.fold >= 0 AND l.fold < p.n_folds) AS INTEGER) AS n_logged
FROM p LEFT JOIN l ON p.search_id = l.search_id AND p.arch = l.arch AND p.init = l.init AND p.alpha = l.alpha
                    AND p.n_iter = l.n_iter AND p.reg = l.reg
GROUP BY p.search_id, p.config_no, p.arch, p.n_folds
HAVING count(l.fold) FILTER (WHERE l.fold >= 0 AND l.fold < p.n_folds) < 2 * p.n_folds
ORDER BY p.search_id, p.config_no"""

SEARCH_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM fold_results WHERE dataset = 'val/test'),
m AS (SELECT search_id, arch, init, alpha, n_iter, reg, avg(roc_auc) AS roc_auc, avg(sens) AS sens,
             avg(spec) AS spec, avg(acc) AS acc FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY roc_auc DESC NULLS LAST, arch, init, alpha,
                                   n_iter, reg) AS rank FROM m)
SELECT search_id, CAST(rank AS INTEGER) AS rank, arch, init, alpha, n_iter, reg, round_even(roc_auc, 4) AS roc_auc,
       round_even(sens, 4) AS sens, round_even(spec, 4) AS spec, round_even(acc, 4) AS acc
FROM r WHERE rank <= 5 ORDER BY search_id, rank"""

SEARCH_DIAGNOSIS_SQL = """
WITH l AS (SELECT DISTINCT * FROM fold_results),
m AS (SELECT search_id, arch, init, alpha, n_iter, reg,
             avg(roc_auc) FILTER (WHERE dataset = 'train' AND NOT isnan(roc_auc)) AS train_auc,
             avg(roc_auc) FILTER (WHERE dataset = 'val/test' AND NOT isnan(roc_auc)) AS val_auc,
             count(*) FILTER (WHERE dataset = 'train') AS n_train,
             count(*) FILTER (WHERE dataset = 'train' AND NOT isfinite(cost)) AS n_diverged,
             count(*) FILTER (WHERE dataset = 'train' AND (tp + fp = 0 OR tn + fn = 0)) AS n_one_class,
             avg(cost) FILTER (WHERE dataset = 'train' AND isfinite(cost)) AS mean_cost
      FROM l GROUP BY ALL)
SELECT search_id, arch, init, alpha, n_iter, reg, train_auc, val_auc, round_even(train_auc - val_auc, 6) AS gap,
       n_train, n_diverged, n_one_class, mean_cost
FROM m ORDER BY search_id, arch, init, alpha, n_iter, reg"""
