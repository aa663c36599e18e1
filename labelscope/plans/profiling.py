"""Profiles of the prepared exams: the tables behind the screening charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import correlation, profile
from labelscope.operators.hypothesis import crosstab as crosstab_counts
from labelscope.operators.kendall import kendall_table
from labelscope.plans import exams


def _inputs(spark: SparkSession, data_dir: str):
    return exams.exam_roles(spark, data_dir), exams.prepared_exams(spark, data_dir)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every value of every feature and of the label."""
    roles, prepared = _inputs(spark, data_dir)
    return profile.value_counts(prepared, [*roles.features, exams.LABEL]).orderBy("feature", "value")


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each categorical level within each class."""
    roles, prepared = _inputs(spark, data_dir)
    return (profile.class_frequencies(prepared, exams.LABEL, list(roles.categorical))
            .orderBy("feature", exams.LABEL, "level"))


def level_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical levels seen in one class only."""
    roles, prepared = _inputs(spark, data_dir)
    return profile.level_mismatches(prepared, exams.LABEL, list(roles.categorical)).orderBy("feature", "level")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin density histogram of each quantitative feature, classes pooled."""
    roles, prepared = _inputs(spark, data_dir)
    return profile.histogram(prepared, list(roles.quantitative)).orderBy("feature", "bin")


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin density histogram of each quantitative feature within each class."""
    roles, prepared = _inputs(spark, data_dir)
    return (profile.class_histogram(prepared, exams.LABEL, list(roles.quantitative))
            .orderBy("feature", exams.LABEL, "bin"))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by class contingency counts of every categorical feature."""
    roles, prepared = _inputs(spark, data_dir)
    return crosstab_counts(prepared, exams.LABEL, list(roles.categorical)).orderBy("feature", "level")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests.

_P = exams.PREPARED_EXAMS_SQL
_QUANT = ("age", "trestbps", "chol", "thalach", "oldpeak", "ca")
_CAT = ("sex", "cp", "fbs", "restecg", "exang", "slope", "thal")
_ALL = exams.EXAM_FEATURES + ("disease",)


def _long(cols, keep=""):
    k = f"{keep}, " if keep else ""
    return (f"UNPIVOT (SELECT {k}{', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in cols)} FROM prepared) "
            f"ON {', '.join(cols)} INTO NAME feature VALUE value")


LEVEL_COUNTS_SQL = f"""
WITH prepared AS ({_P}), long AS ({_long(_ALL)}),
counts AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY ALL)
SELECT feature, value, n, n / sum(n) OVER (PARTITION BY feature) AS share FROM counts ORDER BY feature, value
"""

CROSSTAB_SQL = f"""
WITH prepared AS ({_P}), long AS ({_long(_CAT, 'disease')})
SELECT feature, value AS level, CAST(count(*) FILTER (WHERE disease = 0) AS BIGINT) AS n_class0,
       CAST(count(*) FILTER (WHERE disease = 1) AS BIGINT) AS n_class1
FROM long GROUP BY ALL ORDER BY feature, level
"""

CLASS_FREQUENCIES_SQL = f"""
WITH prepared AS ({_P}), long AS ({_long(_CAT, 'disease')}),
counts AS (SELECT feature, disease, value AS level, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY ALL)
SELECT feature, disease, level, n, n / sum(n) OVER (PARTITION BY feature, disease) AS freq
FROM counts ORDER BY feature, disease, level
"""

LEVEL_MISMATCHES_SQL = f"""
SELECT * FROM ({CROSSTAB_SQL}) WHERE (n_class0 = 0) <> (n_class1 = 0) ORDER BY feature, level
"""


def _histogram_sql(by: str) -> str:
    keep = f"{by}, " if by else ""
    return f"""
WITH prepared AS ({_P}), long AS ({_long(_QUANT, by)}),
stats AS (SELECT {keep}feature,
                 CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                 CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi,
                 count(*) AS rows FROM long GROUP BY ALL),
bins AS (SELECT {keep}feature, lo, hi, (hi - lo) / 20.0 AS width, rows, b AS bin
         FROM stats, range(0, 20) r(b)),
edges AS (SELECT *, lo + bin * width AS lower,
                 CASE WHEN bin = 19 THEN hi ELSE lo + (bin + 1) * width END AS upper FROM bins),
placed AS (SELECT {keep}l.feature, (SELECT count(*) FROM range(1, 20) e(i) WHERE s.lo + i * ((s.hi - s.lo) / 20.0) <= l.value) AS bin
           FROM long l JOIN stats s USING ({keep}feature)),
counts AS (SELECT {keep}feature, bin, count(*) AS n FROM placed GROUP BY ALL)
SELECT e.feature{', ' + by if by else ''}, CAST(e.bin AS INTEGER) AS bin, lower, upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / (e.rows * (upper - lower)) AS density
FROM edges e LEFT JOIN counts c USING ({keep}feature, bin)
ORDER BY feature{', ' + by if by else ''}, bin
"""


HISTOGRAM_SQL = _histogram_sql("")
CLASS_HISTOGRAM_SQL = _histogram_sql("disease")

_MATRIX = ("disease",) + exams.EXAM_FEATURES


def _matrix_sql(source: str) -> str:
    """Long correlation matrix in DuckDB SQL over a CTE ``src`` of the matrix columns."""
    cols = _MATRIX
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                v = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                v = (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
                     f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END")
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {v} AS corr FROM src")
    return f"WITH prepared AS ({_P}), src AS ({source}) " + " UNION ALL ".join(parts)


PEARSON_MATRIX_SQL = _matrix_sql("SELECT * FROM prepared")

SPEARMAN_MATRIX_SQL = _matrix_sql(
    "SELECT " + ", ".join(f"CAST(rank() OVER (ORDER BY {c}) AS DOUBLE) + "
                         f"(count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in _MATRIX)
    + " FROM prepared")


# ---------------------------------------------------------------------------
# Correlation matrices of the prepared and encoded exams.

def _matrix_columns(roles) -> list:
    return [exams.LABEL, *roles.features]


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of prepared columns, label included."""
    roles, prepared = _inputs(spark, data_dir)
    return correlation.pearson_matrix(prepared, _matrix_columns(roles))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation (Pearson of mid-ranks) of every pair of prepared columns."""
    roles, prepared = _inputs(spark, data_dir)
    return correlation.spearman_matrix(prepared, _matrix_columns(roles))


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall tau-b of every pair of prepared columns."""
    roles, prepared = _inputs(spark, data_dir)
    return correlation.kendall_matrix(prepared, _matrix_columns(roles))


def kendall_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b from bucket counts, for tables too large for exact pair counting."""
    roles, prepared = _inputs(spark, data_dir)
    return correlation.kendall_matrix_approx(prepared, _matrix_columns(roles))


def kendall_matrix_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall matrix of every sending site's exams, each site prepared on its own."""
    roles = exams.exam_roles(spark, data_dir)
    prepared = exams.exam_preparation(spark, data_dir, by_site=True).prepared
    found = kendall_table(prepared, _matrix_columns(roles), by="site_key")
    return found.select(F.col("by").alias("site"), "feature_a", "feature_b", "n", "corr")


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked Kendall matrix of the encoded exams: the data behind the correlation heatmap."""
    roles = exams.exam_roles(spark, data_dir)
    encoded, enc = exams.encode_exams(exams.prepared_exams(spark, data_dir), roles)
    columns = [c for c in encoded.columns if c != exams.KEY]
    tau = correlation.kendall_matrix(encoded, columns)
    return correlation.mask_correlations(tau, columns, enc.source_of())
