"""Shards balanced in bytes, words and rows at once, by vector bin packing.

Documents with equal texts form a group.  Groups are gathered into a bounded
number of buckets by a hash of the text; only the buckets' sums reach the
driver, which places the largest first, each where the dot product of its size
vector with the shard's residual capacity is highest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.common import utf8_size, word_count
from labelscope.session import saved
from labelscope.sources.tables import read_table

BUCKETS_PER_SHARD = 1_024
LARGEST = 0.25  # a bucket above this part of a shard is cut into pieces
ROW_OVERHEAD = 8


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``sizes`` has one row per item and one column per measure.

    Measures count as parts of a shard's capacity.  An item goes where the dot
    product with the residual capacity is highest, among the shards that it
    doesn't overfill in the first measure; if there is none, to the emptiest.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), int)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        fits = residual[:, 0] >= share[item, 0]
        fit = np.where(fits, residual @ share[item], -np.inf) if fits.any() else residual[:, 0]
        chosen[item] = best = int(np.argmax(fit))
        residual[best] -= share[item]
    return chosen


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every row's shard and its slot there: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length plus 8 bytes of overhead.  Slots count from 0
    without gaps.  Null texts count as empty.  Equal texts share a shard unless
    they fill more than a quarter of one; then they are spread by id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (utf8_size(F.col("text")) + ROW_OVERHEAD).alias("size"), word_count(F.col("text")).alias("words"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64(text), F.lit(shards * BUCKETS_PER_SHARD)).cast("int").alias("bucket")))
    measures = (F.sum("size"), F.sum("words"), F.count("*"))
    sums = rows.groupBy("bucket").agg(*measures).collect()
    if not sums:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    sizes = np.array([row[1:] for row in sums], float)
    largest = (sizes / np.maximum(sizes.sum(axis=0), 1)).max(axis=1) * shards
    pieces = [(row[0], math.ceil(part / LARGEST)) for row, part in zip(sums, largest)]
    pieces = docs.sparkSession.createDataFrame(pieces, "bucket int, pieces int")
    rows = rows.join(F.broadcast(pieces), "bucket")
    limits = [LARGEST * total / shards for total in sizes.sum(axis=0).tolist()]
    sized = rows.where("pieces > 1").groupBy("group").agg(*[m.alias(name) for m, name in zip(measures, "abc")])
    # Only so many groups can each fill a quarter of a shard.
    torn = F.broadcast(sized.where(" or ".join(f"{name} > {limit!r}D" for name, limit in zip("abc", limits)))
                       .select("group", F.lit(True).alias("torn")))
    together = F.when(F.col("torn"), F.xxhash64("doc_id")).otherwise(F.xxhash64("group"))
    rows = saved(rows.join(torn, "group", "left").withColumn("piece", F.pmod(together, F.col("pieces")).cast("int"))
                 .drop("pieces", "torn", "group"))

    sums = sorted(rows.groupBy("bucket", "piece").agg(*measures).collect())
    chosen = place(np.array([row[2:] for row in sums], float), shards)
    filled, plan = [0] * shards, []
    for (bucket, piece, _, _, count), shard in zip(sums, chosen.tolist()):
        plan.append((bucket, piece, shard, filled[shard]))
        filled[shard] += count
    plan = docs.sparkSession.createDataFrame(plan, "bucket int, piece int, shard int, start long")
    own = Window.partitionBy("bucket", "piece").orderBy("doc_id", "size")
    return (rows.withColumn("place", F.row_number().over(own)).join(F.broadcast(plan), ["bucket", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
