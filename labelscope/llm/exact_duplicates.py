"""Groups of equal texts, by merging sorted runs of digests in a tree.

Every partition sorts the digests of its texts into a run, with the document
that stays and the number of copies for each.  In each round eight neighbouring
runs become one, until a single run is left, itself spread over the cluster.
However many copies a text has, a run holds it once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.common import utf8_size
from labelscope.operators.lookup import looked_up
from labelscope.session import saved
from labelscope.sources.tables import read_table

ROUND_BITS = 3  # runs whose numbers differ in so many last bits meet in a round


def plain_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def merged_runs(digests: DataFrame, largest: bool) -> DataFrame:
    """One row per different text: ``digest, keeper, group_size``.

    ``digests`` has ``run``, ``digest`` and ``member``, a struct by whose order
    the keeper is found.
    """
    keeper = F.max if largest else F.min
    last = digests.agg(F.max("run")).first()[0] or 0
    runs = digests.select("run", "digest", F.col("member").alias("keeper"), F.lit(1).cast("long").alias("group_size"))
    while True:
        last >>= ROUND_BITS
        runs = (runs.withColumn("run", F.shiftright("run", ROUND_BITS)).groupBy("run", "digest")
                .agg(keeper("keeper").alias("keeper"), F.sum("group_size").alias("group_size")))
        if not last:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, largest: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; both their
    SHA-256 and their size must agree.  Null counts as an empty text.  The row
    with the smallest ``doc_id`` of each group stays, or with ``largest`` the one
    with the largest.  A row without an id stays only where no other has one,
    and then ``keep_id`` is null.  Of rows that share id and text, exactly one
    stays.  Other columns are ignored.
    """
    text = plain_case(F.col("text"))
    known = F.col("doc_id").isNotNull()
    rows = saved(docs.select(
        "doc_id", F.struct(F.unhex(F.sha2(text, 256)).alias("sha256"), utf8_size(text).alias("n_bytes")).alias("digest"),
        F.struct((known if largest else ~known).alias("rank"), "doc_id", F.monotonically_increasing_id().alias("row")).alias("member"),
        F.spark_partition_id().alias("run")))
    groups = saved(merged_runs(rows, largest))
    return looked_up(rows.drop("run"), groups, ["digest"], "group_size").select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("member.row") == F.col("keeper.row")).alias("kept"), F.lower(F.hex("digest.sha256")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents; the latest document of each stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), largest=True)
