"""Mean validation metrics per search configuration, kept current as searches append to the log.

The log stream is deduplicated on all columns (exact copies appended by a
restarted search may arrive in different micro-batches; the state remembers
every distinct row) and then averaged per configuration in a streaming
aggregation, so copies are counted once and restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.operators.results import CONFIG, COUNTS, METRICS, VALIDATION
from labelscope.session import scratch_path
from labelscope.sources.tables import FOLD_RESULTS, stream_source
from labelscope.streaming.upserts import read_current, start_update_stream

KEYS = ["search_id", *CONFIG]
OUTPUT = T.StructType(
    [T.StructField("search_id", T.LongType()), T.StructField("arch", T.StringType()),
     T.StructField("init", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
     T.StructField("n_iter", T.LongType()), T.StructField("log_n_iter", T.DoubleType()),
     T.StructField("reg", T.DoubleType()), T.StructField("n_rows", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in METRICS + COUNTS])


def running_means(log: DataFrame) -> DataFrame:
    distinct = log.dropDuplicates([f.name for f in FOLD_RESULTS.fields])
    val = distinct.filter(F.col("dataset") == VALIDATION)
    return (val.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in METRICS],
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in COUNTS])
            .select("search_id", "arch", "init", "alpha", "n_iter",
                    F.log10(F.col("n_iter").cast("double")).alias("log_n_iter"), "reg", "n_rows", *METRICS, *COUNTS))


def run_fold_means_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FOLD_RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = start_update_stream(running_means(reader.parquet(source)), out_dir, checkpoint_dir, KEYS)
    query.awaitTermination()
    return current_means(spark, out_dir)


def current_means(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, out_dir, KEYS, OUTPUT).select(*OUTPUT.fieldNames())


def stream_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold-means stream over the search log of ``data_dir``, run to completion."""
    root = scratch_path(spark, "fold_means")
    return run_fold_means_stream(spark, stream_source(data_dir, "fold_results"), f"{root}/table",
                                 f"{root}/checkpoint")
