"""Evaluation of stored model scores: one job per metric table, grouped by scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import metrics
from labelscope.plans.exams import site_key
from labelscope.sources.tables import read_table
from labelscope.streaming.intake import first_received

TRAIN_DATASET, TEST_DATASET = "train", "val/test"
REQUIRED_SENSITIVITY = (0.9, 0.95, 0.99)


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_predictions(read_table(spark, data_dir, "predictions"))


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates per run, dataset and fold (a NULL fold is its own group)."""
    preds = stored_predictions(spark, data_dir)
    return metrics.classification_metrics(preds, ["run_id", "dataset", "fold"]).orderBy("run_id", "dataset", "fold")


def prediction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the stored scores per run and dataset, folds pooled."""
    preds = stored_predictions(spark, data_dir)
    return metrics.score_auc(preds, ["run_id", "dataset"]).orderBy("run_id", "dataset")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed disease rate against mean score in the score deciles of every run and dataset."""
    preds = stored_predictions(spark, data_dir)
    return metrics.calibration(preds, ["run_id", "dataset"]).orderBy("run_id", "dataset", "decile")


CALIBRATION_SQL = """
WITH usable AS (SELECT DISTINCT * FROM predictions WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
ranked AS (SELECT *, rank() OVER (PARTITION BY run_id, dataset ORDER BY score) - 1 AS smaller,
                  count(*) OVER (PARTITION BY run_id, dataset) AS size FROM usable)
SELECT run_id, dataset, CAST(1 + 10 * smaller // size AS INTEGER) AS decile, count(*) AS n,
       CAST(sum(label) AS BIGINT) AS n_pos, avg(score) AS mean_score, avg(label) AS disease_rate
FROM ranked GROUP BY ALL ORDER BY run_id, dataset, decile
"""


def _test_rows(spark, data_dir):
    return stored_predictions(spark, data_dir).filter(F.col("dataset") == TEST_DATASET)


def prediction_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every run's test scores, collinear intermediate points dropped."""
    return metrics.roc_curve(_test_rows(spark, data_dir), ["run_id"]).orderBy("run_id", F.desc("threshold"))


def prediction_roc_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every run's test scores at every distinct score."""
    return (metrics.roc_curve(_test_rows(spark, data_dir), ["run_id"], drop_intermediate=False)
            .orderBy("run_id", F.desc("threshold")))


def prediction_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the threshold whose training sensitivity is high enough, and what it achieves on the test scores."""
    preds = stored_predictions(spark, data_dir).filter(F.col("dataset").isin(TRAIN_DATASET, TEST_DATASET))
    tuned = metrics.tuned_thresholds(preds, ["run_id"], F.col("dataset") == TRAIN_DATASET, REQUIRED_SENSITIVITY)
    return tuned.orderBy("run_id", "min_sens")


def prediction_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every run by site, sex and decade of age, as first received; NULL where these are unknown."""
    exams = read_table(spark, data_dir, "heart_exams").select("exam_id", "received_at", "site", "sex", "age")
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    people = first_received(exams).select(
        "exam_id", site_key(F.col("site")).alias("site"), known("sex").cast("int").cast("string").alias("sex"),
        (F.floor(known("age") / 10) * 10).cast("int").cast("string").alias("age"))
    preds = _test_rows(spark, data_dir).join(people, "exam_id", "left")
    return metrics.subgroup_metrics(preds, ["run_id"], ["site", "sex", "age"]).orderBy("run_id", "attribute", "level")


def run_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and dataset, the plain means of the fold metrics."""
    preds = stored_predictions(spark, data_dir)
    per_fold = metrics.classification_metrics(preds, ["run_id", "dataset", "fold"])
    return metrics.fold_means(per_fold, ["run_id", "dataset"]).orderBy("run_id", "dataset")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests.

_CLEAN = """
clean AS (SELECT DISTINCT * FROM predictions),
usable AS (SELECT * FROM clean WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))"""

_METRICS = f"""
WITH {_CLEAN},
c AS (SELECT run_id, dataset, fold,
        CAST(count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS BIGINT) AS tn,
        CAST(count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS BIGINT) AS fp,
        CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS BIGINT) AS fn,
        CAST(count(*) FILTER (WHERE score > 0.5 AND label = 1) AS BIGINT) AS tp
      FROM usable GROUP BY run_id, dataset, fold),
r AS (SELECT *, (tn + tp) / (tn + fp + fn + tp) AS acc,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec FROM c)
SELECT run_id, dataset, fold, tn, fp, fn, tp, acc, sens, spec, (sens + spec) / 2 AS roc_auc FROM r"""

CLASSIFICATION_METRICS_SQL = _METRICS + " ORDER BY run_id, dataset, fold"

SCORE_AUC_SQL = f"""
WITH {_CLEAN},
c AS (SELECT run_id, dataset, score, count(*) FILTER (WHERE label = 0) AS neg,
             count(*) FILTER (WHERE label = 1) AS pos FROM usable GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, dataset ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT run_id, dataset, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
             sum(pos * (below + neg / 2.0)) AS wins FROM r GROUP BY ALL)
SELECT run_id, dataset, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS score_auc
FROM a ORDER BY run_id, dataset"""


def _roc_sql(drop: bool) -> str:
    keep = ("WHERE rn = 1 OR next_score IS NULL OR NOT (neg = next_neg AND pos = next_pos)" if drop else "")
    return f"""
WITH {_CLEAN},
t AS (SELECT * FROM usable WHERE dataset = 'val/test'),
c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 0) AS neg,
             count(*) FILTER (WHERE label = 1) AS pos FROM t GROUP BY ALL),
tot AS (SELECT run_id, sum(neg) AS n_neg, sum(pos) AS n_pos, max(score) AS top FROM c GROUP BY run_id),
cum AS (SELECT *, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp, row_number() OVER w AS rn,
               lead(score) OVER w AS next_score, lead(neg) OVER w AS next_neg, lead(pos) OVER w AS next_pos
        FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT * FROM cum {keep})
SELECT run_id, threshold, fpr, tpr FROM (
  SELECT run_id, top + 1 AS threshold, CASE WHEN n_neg > 0 THEN 0.0 END AS fpr,
         CASE WHEN n_pos > 0 THEN 0.0 END AS tpr FROM tot
  UNION ALL
  SELECT p.run_id, p.score, CASE WHEN n_neg > 0 THEN fp / n_neg END, CASE WHEN n_pos > 0 THEN tp / n_pos END
  FROM pts p JOIN tot USING (run_id))
ORDER BY run_id, threshold DESC"""


ROC_CURVE_SQL = _roc_sql(True)
ROC_CURVE_FULL_SQL = _roc_sql(False)

RUN_FOLD_SUMMARY_SQL = f"""
WITH m AS ({_METRICS})
SELECT run_id, dataset, CAST(count(fold) AS BIGINT) AS n_folds, avg(acc) AS acc, avg(sens) AS sens,
       avg(spec) AS spec, avg(roc_auc) AS roc_auc
FROM m WHERE fold IS NOT NULL GROUP BY run_id, dataset ORDER BY run_id, dataset"""

THRESHOLDS_SQL = f"""
WITH {_CLEAN},
m AS (SELECT unnest([0.9::DOUBLE, 0.95::DOUBLE, 0.99::DOUBLE]) AS min_sens),
s AS (SELECT run_id, score, sum(sum(label)) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(sum(label)) OVER (PARTITION BY run_id) AS pos
      FROM usable WHERE dataset = 'train' GROUP BY run_id, score),
t AS (SELECT r.run_id, min_sens, (SELECT max(score) FROM s WHERE s.run_id = r.run_id AND pos > 0 AND tp / pos >= min_sens) AS threshold
      FROM (SELECT DISTINCT run_id FROM usable) r, m)
SELECT t.run_id, min_sens, threshold,
       CASE WHEN threshold IS NOT NULL THEN avg(CAST(score >= threshold AS INTEGER)) FILTER (WHERE label = 1) END AS sens,
       CASE WHEN threshold IS NOT NULL THEN avg(CAST(score < threshold AS INTEGER)) FILTER (WHERE label = 0) END AS spec
FROM t LEFT JOIN (SELECT * FROM usable WHERE dataset = 'val/test') u ON u.run_id = t.run_id
GROUP BY t.run_id, min_sens, threshold ORDER BY t.run_id, min_sens"""

SUBGROUPS_SQL = f"""
WITH {_CLEAN},
e AS (SELECT * FROM heart_exams QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY received_at) = 1),
j AS (SELECT run_id, label, score > 0.5 AS called, lower(trim(site)) AS site,
             CASE WHEN NOT isnan(sex) THEN CAST(CAST(sex AS INTEGER) AS VARCHAR) END AS sex,
             CASE WHEN NOT isnan(age) THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) END AS age
      FROM usable LEFT JOIN e USING (exam_id) WHERE dataset = 'val/test'),
a AS (SELECT run_id, label, called, 'site' AS attribute, site AS level FROM j
      UNION ALL SELECT run_id, label, called, 'sex', sex FROM j UNION ALL SELECT run_id, label, called, 'age', age FROM j),
c AS (SELECT run_id, attribute, level, count(*) FILTER (WHERE NOT called AND label = 0) AS tn,
             count(*) FILTER (WHERE called AND label = 0) AS fp, count(*) FILTER (WHERE NOT called AND label = 1) AS fn,
             count(*) FILTER (WHERE called AND label = 1) AS tp FROM a GROUP BY ALL),
r AS (SELECT *, (tn + tp) / (tn + fp + fn + tp) AS acc, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec FROM c)
SELECT *, (sens + spec) / 2 AS roc_auc FROM r ORDER BY run_id, attribute, level NULLS FIRST"""
