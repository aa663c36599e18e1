"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``; nodes without a link do not
    appear in the result, and an empty graph gives no rows.  Each pass ties
    every node's neighbours to the smallest of them, first the larger ones and
    then the smaller ones, which halves long chains; the passes end when every
    component is a star around its smallest node.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(links.select("b", "b")).distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
