"""Exact search for the best inner products, by tiled matrix products.

Queries and vectors are dealt over a grid of bounded blocks.  Each cell of the
grid multiplies its queries with its vectors, keeps a short list per query,
and the lists are merged in a tree.  No approximation is made at any point.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.sources.tables import read_table

VECTOR_ROWS, QUERY_ROWS = 8_192, 32_768  # rows of one side of a grid cell
TILE = 1_024  # queries of one matrix product
FAN_IN = 16  # short lists that one merge takes in


def best_of_tile(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of every query within one cell, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    for first in range(0, len(query_ids), TILE):
        own = query_ids[first:first + TILE]
        scores = queries[first:first + TILE] @ vectors.T
        for column in np.flatnonzero(np.isin(ids, own)):
            scores[own == ids[column], column] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        found.append(pd.DataFrame({"query_id": own[row[keep]], "vec_id": ids[column[keep]],
                                   "score": score[keep].astype(np.int64)}))
    return pd.concat(found)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers
    (exact while products stay below 2**53).  A query never finds rows of its
    own id; vectors of another length are no candidates.  Ties go to the
    smaller ``vec_id``.  Rows without an id or a vector take no part.  An id
    that repeats among the queries asks once, with its smallest vector.
    """
    vectors = vectors.select("vec_id", "vector").dropna().withColumn("dim", F.size("vector"))
    queries = (queries.select(F.col("vec_id").alias("query_id"), "vector").dropna()
               .groupBy("query_id").agg(F.min("vector").alias("query")).withColumn("dim", F.size("query")))
    stripes = max(1, math.ceil(vectors.count() / VECTOR_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(rows, key, own, own_size, other, other_size):
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_size)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_size - 1)))))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "list": []})
        best = best_of_tile(queries["query_id"].to_numpy(), np.stack(queries["query"]).astype(np.float64),
                            vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64), k)
        return best.assign(list=vectors["stripe"].iloc[0])

    cell = ("dim", "stripe", "block")
    lists = (dealt(queries, "query_id", "block", blocks, "stripe", stripes).groupBy(*cell)
             .cogroup(dealt(vectors, "vec_id", "stripe", stripes, "block", blocks).groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score long, list int"))
    while stripes > 1:
        stripes = math.ceil(stripes / FAN_IN)
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN).cast("int"))
        lists = _best(lists, k, "query_id", "list").drop("rank")
    return _best(lists, k, "query_id").select("query_id", "rank", "vec_id", "score")


def _best(lists: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return best_matches(rows, rows.where("vec_id % 50 = 0"), k=5)
