"""Declared schemas of the project tables and a reader that enforces them.

Reading with a declared schema means a changed file fails loudly instead of
silently changing types, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HEART_EXAMS = _struct([
    ("exam_id", _L), ("site", _S), ("examined_at", _TS), ("received_at", _TS), ("source_file", _S),
    ("age", _D), ("sex", _D), ("cp", _D), ("trestbps", _D), ("chol", _D), ("fbs", _D),
    ("restecg", _D), ("thalach", _D), ("exang", _D), ("oldpeak", _D), ("slope", _D),
    ("ca", _S), ("thal", _S), ("num", _D),
])

FEATURE_CATALOG = _struct([
    ("feature", _S), ("position", _I), ("role", _S), ("description", _S), ("missing_marker", _S),
])

SEARCH_CONFIGS = _struct([
    ("search_id", _L), ("config_no", _I), ("hidden", T.ArrayType(_I, True)), ("activation", _S),
    ("init", _D), ("alpha", _D), ("n_iter", _L), ("reg", _D), ("n_folds", _I), ("created_at", _TS),
])

# The grid-search log: one row per configuration, fold and dataset.
FOLD_RESULTS = _struct([
    ("search_id", _L), ("fold", _I), ("dataset", _S), ("arch", _S), ("init", _D), ("alpha", _D),
    ("n_iter", _L), ("reg", _D), ("roc_auc", _D), ("sens", _D), ("spec", _D), ("acc", _D),
    ("tn", _L), ("fp", _L), ("fn", _L), ("tp", _L), ("cost", _D),
])

PREDICTIONS = _struct([
    ("run_id", _L), ("exam_id", _L), ("dataset", _S), ("fold", _I), ("label", _I), ("score", _D),
])

NETWORK_PARAMS = _struct([
    ("model_id", _L), ("layer", _I), ("unit", _I), ("input", _S), ("weight", _D), ("activation", _S),
])

SCHEMAS = {
    "heart_exams": HEART_EXAMS,
    "feature_catalog": FEATURE_CATALOG,
    "search_configs": SEARCH_CONFIGS,
    "fold_results": FOLD_RESULTS,
    "predictions": PREDICTIONS,
    "network_params": NETWORK_PARAMS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_source(data_dir: str, name: str) -> str:
    """A path pattern a file stream can watch: table ``name`` as one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"
