"""The stress-test exam tables: roles, preparation and the case table.

Raw exam records arrive from many sites, with copies, re-sent records, text
codes with blanks and junk, and missing values.  These helpers read them with
their declared schemas and build the prepared case table that every analysis
starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.numeric import strip_blanks
from labelscope.operators.encode import OneHotEncoder, fit_one_hot
from labelscope.operators.prepare import Preparation, missing_summary, outcome_summary, quarantine, text_columns
from labelscope.operators.scale import fold_scaler_stats, scaler_stats, standardize
from labelscope.operators.split import holdout_split, stratified_kfold
from labelscope.roles import FeatureRoles, descriptions_frame, roles_from_catalog
from labelscope.session import scratch_path
from labelscope.sources.published import publish
from labelscope.sources.tables import read_table

KEY = "exam_id"
# Write the deduplicated records once per preparation (see Preparation).
CHECKPOINT_DEDUP = True
LABEL = "disease"
SITE = "site"


def exam_roles(spark: SparkSession, data_dir: str) -> FeatureRoles:
    """Column roles as the feature catalog states them."""
    return roles_from_catalog(read_table(spark, data_dir, "feature_catalog"), key=KEY, label=LABEL)


def raw_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_exams")


def site_key(c=None):
    """Sites compare without surrounding blanks and without case."""
    return F.lower(strip_blanks(F.col(SITE) if c is None else c))


def exam_preparation(spark: SparkSession, data_dir: str, by_site: bool = False) -> Preparation:
    roles = exam_roles(spark, data_dir)
    raw = raw_exams(spark, data_dir)
    if by_site:
        raw = raw.withColumn("site_key", site_key())
        return Preparation(raw, roles, by=["site_key"], checkpoint=CHECKPOINT_DEDUP)
    return Preparation(raw, roles, checkpoint=CHECKPOINT_DEDUP)


def prepared_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared exams: exam_id, disease, then the 13 features as doubles."""
    return exam_preparation(spark, data_dir).prepared


def exam_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose coded text is neither a number, the marker nor blank."""
    roles = exam_roles(spark, data_dir)
    raw = raw_exams(spark, data_dir)
    return quarantine(raw, text_columns(raw, roles), roles.markers, KEY)


def exam_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptions_frame(spark, exam_roles(spark, data_dir))


def write_prepared_exams(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared exams, published as table ``prepared``.

    This and the next two jobs add a version to the published tables below
    ``out_dir``, by default a new folder below the checkpoint root, and return the table as
    written.
    """
    version = publish(spark, out_dir or scratch_path(spark, "prepared_exams"), {"prepared": prepared_exams(spark, data_dir)})
    return version.table(spark, "prepared")


def write_exam_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of :func:`exam_quarantine`, published as table ``quarantine``."""
    version = publish(spark, out_dir or scratch_path(spark, "exam_quarantine"), {"quarantine": exam_quarantine(spark, data_dir)})
    return version.table(spark, "quarantine")


def write_encoded_exams(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The design table, published as ``encoded`` with the fitted ``levels`` that later records are encoded by."""
    encoded, encoder = encode_exams(prepared_exams(spark, data_dir), exam_roles(spark, data_dir))
    version = publish(spark, out_dir or scratch_path(spark, "encoded_exams"),
                      {"encoded": encoded, "levels": encoder.to_frame(spark)})
    return version.table(spark, "encoded")


DEFAULT_SEED = 10
N_FOLDS = 4


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinical column: deduplicated exams, how many lack a value, and the fill value."""
    return missing_summary(exam_preparation(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared exams per raw severity value with the disease label it maps to."""
    return outcome_summary(exam_preparation(spark, data_dir))


def exam_encoder(prepared: DataFrame, roles: FeatureRoles, drop_first: bool = False) -> OneHotEncoder:
    return fit_one_hot(prepared, list(roles.categorical), drop_first)


def encode_exams(prepared: DataFrame, roles: FeatureRoles, drop_first: bool = False) -> tuple[DataFrame, OneHotEncoder]:
    """Quantitative features stay; each categorical becomes 0/1 indicators per level."""
    enc = exam_encoder(prepared, roles, drop_first)
    return enc.transform(prepared, [KEY, LABEL, *roles.quantitative]), enc


def encoded_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The design table: exam_id, disease, quantitative features, one indicator per level."""
    roles = exam_roles(spark, data_dir)
    return encode_exams(prepared_exams(spark, data_dir), roles)[0]


def encoded_exams_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-rank design: the smallest level of each categorical has no indicator."""
    roles = exam_roles(spark, data_dir)
    return encode_exams(prepared_exams(spark, data_dir), roles, drop_first=True)[0]


def design_features(encoded: DataFrame) -> list[str]:
    return [c for c in encoded.columns if c not in (KEY, LABEL)]


def exam_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every encoded feature over all exams."""
    enc = encoded_exams(spark, data_dir)
    feats = design_features(enc)
    pos = F.create_map(*[x for i, c in enumerate(feats) for x in (F.lit(c), F.lit(i))])
    return scaler_stats(enc, feats).orderBy(pos[F.col("feature")])


def standardized_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded feature scaled by its mean and sample standard deviation over all exams."""
    enc = encoded_exams(spark, data_dir)
    feats = design_features(enc)
    return standardize(enc, feats, scaler_stats(enc, feats))


def exam_holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 train/test split of the prepared exams by a seeded key hash."""
    return holdout_split(prepared_exams(spark, data_dir).select(KEY, LABEL), KEY, LABEL, seed)


def exam_holdout_split_stratified(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 split that keeps the class balance in both parts."""
    return holdout_split(prepared_exams(spark, data_dir).select(KEY, LABEL), KEY, LABEL, seed, stratify=True)


def exam_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Four stratified cross-validation folds of the prepared exams."""
    return stratified_kfold(prepared_exams(spark, data_dir).select(KEY, LABEL), KEY, LABEL, seed, N_FOLDS)


def exam_fold_scaler_stats(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per fold, scaling statistics of the rows outside the fold."""
    enc = encoded_exams(spark, data_dir)
    feats = design_features(enc)
    folded = stratified_kfold(enc, KEY, LABEL, seed, N_FOLDS)
    return fold_scaler_stats(folded, feats, "fold", N_FOLDS)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the Spark plans.  Columns of an exam record, in catalog order.
EXAM_FEATURES = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
                 "exang", "oldpeak", "slope", "ca", "thal")
EXAM_TEXT_COLUMNS = ("ca", "thal")
EXAM_CLINICAL = EXAM_FEATURES + ("num",)


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _valid_sql(c: str) -> str:
    t = _strip_sql(c)
    return f"({c} IS NULL OR {t} IN ('?', '') OR regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?'))"


def _marked_sql(c: str) -> str:
    if c in EXAM_TEXT_COLUMNS:
        t = _strip_sql(c)
        v = f"CASE WHEN {t} IN ('?', '') THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END"
    else:
        v = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {c}"


def _mode_sql(c: str, src: str = "dedup") -> str:
    return (f"(SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


# Valid rows, missing values marked, one row per distinct clinical combination.
DEDUPLICATED_EXAMS_SQL = f"""
SELECT min(exam_id) AS exam_id, {', '.join(EXAM_CLINICAL)}
FROM (SELECT exam_id, {', '.join(_marked_sql(c) for c in EXAM_CLINICAL)}
      FROM heart_exams
      WHERE {' AND '.join(_valid_sql(c) for c in EXAM_TEXT_COLUMNS)}) AS marked
GROUP BY {', '.join(EXAM_CLINICAL)}
"""

# The prepared exams: modes filled in, outcome made binary.
PREPARED_EXAMS_SQL = f"""
WITH dedup AS ({DEDUPLICATED_EXAMS_SQL}),
imputed AS (
  SELECT exam_id, {', '.join(f'coalesce({c}, {_mode_sql(c)}) AS {c}' for c in EXAM_CLINICAL)}
  FROM dedup)
SELECT exam_id, CAST(CASE WHEN num = 0 THEN 0 ELSE 1 END AS INTEGER) AS disease,
       {', '.join(EXAM_FEATURES)}
FROM imputed
"""

# Records whose ca or thal text is invalid: one row per record and column.
EXAM_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT exam_id, received_at, source_file, '{c}' AS \"column\", {c} AS value "
    f"FROM heart_exams WHERE NOT {_valid_sql(c)}" for c in EXAM_TEXT_COLUMNS)

# Per clinical column after deduplication: rows, missing values and the mode.
MISSING_REPORT_SQL = f"""
WITH dedup AS ({DEDUPLICATED_EXAMS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing, {_mode_sql(c)} AS mode FROM dedup"
    for c in EXAM_CLINICAL)

# Prepared rows per raw outcome value, after the outcome is imputed.
OUTCOME_COUNTS_SQL = f"""
WITH dedup AS ({DEDUPLICATED_EXAMS_SQL}),
filled AS (SELECT coalesce(num, {_mode_sql('num')}) AS num FROM dedup)
SELECT num, CAST(CASE WHEN num = 0 THEN 0 ELSE 1 END AS INTEGER) AS disease, CAST(count(*) AS BIGINT) AS n
FROM filled GROUP BY num
"""

# Levels of the categorical exam features in this data, ascending, as the
# design table encodes them.
EXAM_LEVELS = {"sex": (0, 1), "cp": (1, 2, 3, 4), "fbs": (0, 1), "restecg": (0, 1, 2), "exang": (0, 1),
               "slope": (1, 2, 3), "thal": (3, 6, 7)}
EXAM_QUANTITATIVE = ("age", "trestbps", "chol", "thalach", "oldpeak", "ca")


def _encoded_sql(drop_first: bool) -> str:
    ind = [f"CAST(CASE WHEN {f} = {lv} THEN 1 ELSE 0 END AS INTEGER) AS {f}_{lv}"
           for f, levels in EXAM_LEVELS.items() for lv in (levels[1:] if drop_first else levels)]
    return (f"WITH prepared AS ({PREPARED_EXAMS_SQL}) SELECT exam_id, disease, {', '.join(EXAM_QUANTITATIVE)}, "
            f"{', '.join(ind)} FROM prepared")


ENCODED_EXAMS_SQL = _encoded_sql(False)
ENCODED_EXAMS_DROP_FIRST_SQL = _encoded_sql(True)
_DESIGN = list(EXAM_QUANTITATIVE) + [f"{f}_{lv}" for f, levels in EXAM_LEVELS.items() for lv in levels]

SCALER_STATS_SQL = f"WITH enc AS ({ENCODED_EXAMS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS std FROM enc"
    for c in _DESIGN)

STANDARDIZED_EXAMS_SQL = (
    f"WITH enc AS ({ENCODED_EXAMS_SQL}), st AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _DESIGN)
    + " FROM enc) SELECT exam_id, disease, "
    + ", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / (s_{c} + 1e-9) AS {c}" for c in _DESIGN)
    + " FROM enc, st")

_HASH = "CAST(('0x' || substr(md5('10:' || CAST(exam_id AS VARCHAR)), 1, 15)) AS BIGINT)"
# The quarter of its class in which a row lies in hash order.
_POSITION = f"row_number() OVER (PARTITION BY disease ORDER BY {_HASH}, exam_id) - 1"
_FOLD = " + ".join(f"CAST({_POSITION} >= {i} * count(*) OVER (PARTITION BY disease) // 4 AS INTEGER)" for i in (1, 2, 3))

HOLDOUT_SPLIT_SQL = f"""
WITH prepared AS ({PREPARED_EXAMS_SQL}),
pos AS (SELECT exam_id, disease, row_number() OVER (ORDER BY {_HASH}, exam_id) - 1 AS p,
               count(*) OVER () AS n FROM prepared)
SELECT exam_id, disease, CASE WHEN p < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS dataset FROM pos"""

HOLDOUT_SPLIT_STRATIFIED_SQL = f"""
WITH prepared AS ({PREPARED_EXAMS_SQL}),
sizes AS (SELECT disease, count(*) AS nc, floor(0.2 * count(*)) AS fl, 0.2 * count(*) - floor(0.2 * count(*)) AS fr
          FROM prepared GROUP BY disease),
total AS (SELECT ceil(0.2 * sum(nc)) - sum(fl) AS extra FROM sizes),
quota AS (SELECT disease, fl + CASE WHEN fr > 1e-9 AND row_number() OVER (ORDER BY fr DESC, CAST(disease AS VARCHAR))
                                        <= (SELECT extra FROM total) THEN 1 ELSE 0 END AS q FROM sizes),
pos AS (SELECT exam_id, disease, row_number() OVER (PARTITION BY disease ORDER BY {_HASH}, exam_id) - 1 AS p
        FROM prepared)
SELECT exam_id, disease, CASE WHEN p < q THEN 'test' ELSE 'train' END AS dataset FROM pos JOIN quota USING (disease)"""

STRATIFIED_KFOLD_SQL = f"""
WITH prepared AS ({PREPARED_EXAMS_SQL})
SELECT exam_id, disease,
       {_FOLD} AS fold
FROM prepared"""

FOLD_STANDARDIZE_SQL = f"""
WITH enc AS ({ENCODED_EXAMS_SQL}),
folds AS (SELECT exam_id, {_FOLD} AS fold FROM enc),
long AS (UNPIVOT (SELECT enc.exam_id, fold, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _DESIGN)}
                  FROM enc JOIN folds USING (exam_id)) ON {', '.join(_DESIGN)} INTO NAME feature VALUE x),
train AS (SELECT k.k AS fold, feature, x FROM long, range(0, 4) k(k) WHERE long.fold <> k.k)
SELECT CAST(fold AS INTEGER) AS fold, feature, CAST(count(x) AS BIGINT) AS n_train, avg(x) AS mean,
       stddev_samp(x) AS std FROM train GROUP BY fold, feature"""
