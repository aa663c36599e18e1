"""Import of record files that have neither a header nor a key.

A file is a list of comma-separated values in the order of the feature catalog,
with '?' for what is missing.  As no key comes with the records, each is known
by a hash of its own values: it keeps its id in whatever file and place it
arrives, and a record that arrives twice is one record.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.operators.prepare import Preparation, quarantine
from labelscope.roles import FeatureRoles
from labelscope.sources.csvlog import scan_records_with_corrupt
from labelscope.sources.published import Version, publish

RECORD_KEY = "record_id"
CORRUPT = "corrupt_record"


def record_schema(roles: FeatureRoles) -> T.StructType:
    """The columns of a record file: numbers, and text where a column has its own marker for what is missing."""
    return T.StructType([T.StructField(c, T.StringType() if c in roles.markers else T.DoubleType()) for c in roles.clinical])


def import_records(spark: SparkSession, path: str, roles: FeatureRoles, out_dir: str) -> Version:
    """Prepare the record files at ``path`` and publish the result below ``out_dir``.

    The tables are ``prepared`` (``record_id``, the label, the features) and ``quarantine``:
    ``source_file``, ``column`` and ``value`` of every text that is no number,
    and the whole record, with a null ``column``, where it doesn't fit the columns.
    """
    roles = replace(roles, key=RECORD_KEY, keyed=False)
    records = (scan_records_with_corrupt(spark, path, record_schema(roles), CORRUPT)
               .withColumn("source_file", F.col("_metadata.file_path")))
    prep = Preparation(records.where(F.col(CORRUPT).isNull()).drop(CORRUPT), roles)
    invalid = quarantine(records, prep.text_columns, roles.markers, "source_file", context=(), corrupt=CORRUPT)
    return publish(spark, out_dir, {"prepared": prep.prepared, "quarantine": invalid})
