"""Keyed results of a stream, kept as a table of published updates.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
result changed.  A rule that can be applied to its own results, such as a smallest value, needs no state
beside the table: each batch is reduced by it, and so are the batches together.  Each batch is published under its number; a batch replayed after a
failure is published again, and readers take its last version.  Now and then
the current table is published as a snapshot, from which readers then start.  All
of this is one list of versions, so a reader sees a batch or a snapshot whole or
not at all, and a job stopped while it writes one leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labelscope.sources.published import Version, publish, versions

COMPACT_EVERY = 50  # batches between two snapshots
ROWS, BATCH, SNAPSHOT = "rows", "batch_id", "up_to"
Rule = Callable[[DataFrame], DataFrame]


def start_update_stream(result: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str], available_now: bool = True,
                        processing_time: str | None = None, compact_every: int = COMPACT_EVERY,
                        rule: Rule | None = None) -> StreamingQuery:
    """Start publishing the changed rows of every micro-batch below ``out_dir``.

    With a ``rule``, ``result`` may hold several rows of a key, which it reduces to one.
    """
    schema = result.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = (rule(batch) if rule else batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        publish(batch.sparkSession, out_dir, {ROWS: numbered}, {BATCH: batch_id})
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out_dir, keys, schema, rule)

    writer = (result.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def live_versions(spark: SparkSession, out_dir: str) -> list[Version]:
    """The last snapshot and the last version of every batch after it."""
    found = versions(spark, out_dir)
    snapshots = [v for v in found if SNAPSHOT in v.details][-1:]
    up_to = snapshots[0].details[SNAPSHOT] if snapshots else -1
    batches = {v.details[BATCH]: v for v in found if v.details.get(BATCH, -1) > up_to}
    return snapshots + list(batches.values())


def compact(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType, rule: Rule | None = None) -> None:
    """Publish the current table as a snapshot.  What it replaces stays on disk, but is no longer read."""
    up_to = max(v.details.get(BATCH, v.details.get(SNAPSHOT)) for v in live_versions(spark, out_dir))
    current = read_current(spark, out_dir, keys, schema, rule).withColumn(BATCH, F.lit(up_to).cast("long"))
    publish(spark, out_dir, {ROWS: current}, {SNAPSHOT: up_to})


def read_current(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType, rule: Rule | None = None) -> DataFrame:
    """The latest row of every key, or the one that ``rule`` makes of all its rows."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    folders = [f"{v.folder}/{ROWS}" for v in live_versions(spark, out_dir)]
    updates = spark.read.schema(with_batch).parquet(*folders) if folders else spark.createDataFrame([], with_batch)
    if len(folders) == 1:  # one version has each key once
        return updates.drop(BATCH)
    if rule:
        return rule(updates.drop(BATCH))
    cols = [c for c in schema.fieldNames() if c not in keys and c != BATCH]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
