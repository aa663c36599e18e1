"""A training corpus from raw documents, stage by stage.

Each stage takes the rows that the one before it kept, as a table, and returns
the next table.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm import language, mixing, packing, repeats, simhash
from labelscope.session import scratch_path
from labelscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` filled in where it was missing."""
    samples = language.learn_languages(docs)
    found = language.with_language(docs, samples).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows that share that id stay once; so do rows without an id that share a text.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return kept.withColumn("_t", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", "_t"]).drop("_t")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; ``n_chars`` follows the new text."""
    return (repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them."""
    return mixing.mixed_corpus(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document, with its ids."""
    return packing.pack_documents(docs, packing.vocabulary(), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each table written to the shared folder before the next stage reads it."""
    folder = scratch_path(spark, "corpus")
    table = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, table, data_dir).write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
    return table
