"""Ranks of several columns at once, from one sort of their distinct values.

Columns of measurements and codes have few different values, whatever the number of rows.  Their ranks go to
every task, and rows get them where they are.  Only columns with more values are taken apart and joined.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators.lookup import looked_up
from labelscope.operators.ordered import running_totals
from labelscope.session import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED_VALUES = 1 << 20  # different values, of all groups and columns together, whose ranks go to every task


def value_ranks(long: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., value, n, rank): per distinct value its rows, and twice the mean of the 1-based ranks they span."""
    counts = saved(long.groupBy(*keys, "value").agg(F.count("*").alias("n")))
    ranked = running_totals(counts, keys, "value", ["n"])
    return ranked.select(*keys, "value", "n", (2 * F.col("before_n") + F.col("n") + 1).alias("rank"))


def ranks_in_place(rows: DataFrame, ranks: DataFrame, names: list[str]) -> DataFrame:
    """(by, row, names...): the columns ``names`` of ``rows`` replaced by their ``ranks``, of which there is a bounded number."""
    listed = ranks.where(F.col("column").isin(names)).select("by", "column", "value", "rank").toArrow()
    groups = pc.unique(listed["by"])
    tables = {}
    for name in names:
        own = listed.filter(pc.equal(listed["column"], name))
        values, codes = np.unique(own["value"].to_numpy(), return_inverse=True)
        keys = pc.index_in(own["by"], value_set=groups).to_numpy().astype(np.int64) * (len(values) + 1) + codes
        order = np.argsort(keys)
        tables[name] = values, keys[order], np.append(own["rank"].to_numpy()[order], 0)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # A group without any value isn't listed; all its ranks are missing.
            group = pc.index_in(batch["by"], value_set=groups).fill_null(0).to_numpy().astype(np.int64)
            columns = [batch["by"], batch["row"]]
            for name, (values, keys, found) in tables.items():
                column = batch[name].to_numpy(zero_copy_only=False)
                places = np.searchsorted(keys, group * (len(values) + 1) + np.searchsorted(values, column))
                columns.append(pa.array(found[places], mask=np.isnan(column)))
            yield pa.RecordBatch.from_arrays(columns, names=["by", "row", *tables])

    by_type = rows.schema["by"].dataType.simpleString()
    return rows.select("by", "row", *names).mapInArrow(ranked, f"by {by_type}, row long, " + ", ".join(f"{name} long" for name in names))


def ranked_rows(df: DataFrame, columns: list[str], by: str | None = None) -> DataFrame:
    """(by, size, columns...): every column replaced by twice its mid-rank within ``by``, a whole number; NULL where it has no value.

    ``size`` is the number of rows of the row's group.  NaN counts as no value.  Rows without any value are left out.
    Columns with too many different values to list are taken apart into (row, column, value), and put together again with their ranks.
    """
    group = F.lit(0) if by is None else F.col(by)
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)]
    rows = saved(df.select(group.alias("by"), F.monotonically_increasing_id().alias("row"), *values))
    names = [f"c{i}" for i in range(len(columns))]
    long = rows.unpivot(["by", "row"], names, "column", "value").where(F.col("value").isNotNull())
    ranks = saved(value_ranks(long, ["by", "column"]))
    sizes = saved(rows.groupBy("by").agg(F.count("*").alias("size")))
    different = {r["column"]: r["count"] for r in ranks.groupBy("column").count().collect()}
    listed, total = [], 0
    for name in sorted(names, key=lambda name: different.get(name, 0)):
        total += different.get(name, 0)
        if total <= LISTED_VALUES:
            listed.append(name)
    found = ranks_in_place(rows, ranks, listed) if listed else rows.select("by", "row")
    rest = [name for name in names if name not in listed]
    if rest:
        joined = looked_up(long.where(F.col("column").isin(rest)), ranks.where(F.col("column").isin(rest)), ["by", "column", "value"], "n")
        found = found.join(joined.groupBy("row").agg(*[F.max(F.when(F.col("column") == name, F.col("rank"))).alias(name) for name in rest]),
                           "row", "left")
    found = found.where(F.coalesce(*names).isNotNull())
    if rest:
        return looked_up(saved(found), sizes, ["by"], "size").select("by", "size", *names)
    # Every group that is left has listed values, so there are no more groups than those.
    sizes = F.broadcast(sizes.withColumnRenamed("by", "_by"))
    return found.join(sizes, F.col("by").eqNullSafe(F.col("_by"))).select("by", "size", *names)
