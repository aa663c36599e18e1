"""Continuous intake of exam records: the first received record of every exam.

Records arrive as files in receipt order.  Every micro-batch adds the first
record of each of its exams to the table, and of an exam in several batches
the one with the smallest received_at counts.  So the table is all the state
there is, late or re-sent records never
displace the first one and no record is dropped for lateness.  Whatever the
micro-batch sizes or restarts, the current table equals the batch rule
applied to every record received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.session import scratch_path
from labelscope.sources.tables import HEART_EXAMS, stream_source
from labelscope.streaming.upserts import COMPACT_EVERY, read_current, start_update_stream

KEY = "exam_id"


def first_received(records: DataFrame) -> DataFrame:
    """Per exam, the record with the smallest received_at."""
    cols = [c for c in records.columns if c != KEY]
    # Records compare by their first field, and by the others only where that is equal.
    best = records.groupBy(KEY).agg(F.min(F.struct("received_at", *[c for c in cols if c != "received_at"])).alias("_first"))
    return best.select(KEY, *[F.col(f"_first.{c}").alias(c) for c in cols])


def run_intake_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every record file available under ``source`` and return the deduplicated table.

    Restarting with the same ``out_dir`` and ``checkpoint_dir`` resumes after
    the last completed micro-batch.
    """
    reader = spark.readStream.schema(HEART_EXAMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source)
    query = start_update_stream(records, out_dir, checkpoint_dir, [KEY], compact_every=compact_every, rule=first_received)
    query.awaitTermination()
    return current_intake(spark, out_dir)


def current_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = [f.name for f in HEART_EXAMS.fields]
    return read_current(spark, out_dir, [KEY], HEART_EXAMS, first_received).select(*cols)


def stream_dedup_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake stream over the exam records of ``data_dir``, run to completion."""
    root = scratch_path(spark, "intake")
    return run_intake_stream(spark, stream_source(data_dir, "heart_exams"), f"{root}/table", f"{root}/checkpoint")


# Reference SQL (DuckDB dialect): the batch rule the stream must equal.
FIRST_RECEIVED_SQL = """
SELECT exam_id, site, examined_at, received_at, source_file, age, sex, cp, trestbps, chol, fbs, restecg,
       thalach, exang, oldpeak, slope, ca, thal, num
FROM heart_exams
QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY received_at) = 1
ORDER BY exam_id"""
