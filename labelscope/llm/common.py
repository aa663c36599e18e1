"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
CELL_BATCH_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words of ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_size(text: Column) -> Column:
    """UTF-8 bytes of ``text`` as a long; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def meeting_cells(rows: DataFrame, key: str, identity: Column, limit: int) -> DataFrame:
    """``rows`` with a column ``cell``, such that any two rows of a key meet in a cell of bounded size.

    A key of up to ``limit`` rows is one cell.  A larger one is cut into blocks
    by ``identity``, a hash that tells its rows apart, and there is a cell for
    each pair of blocks; its rows are copied to all cells of their block.
    """
    crowded = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
               .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_blocks")))
    block = F.pmod(identity, F.col("_blocks")).cast("int")
    cells = F.when(F.col("_blocks").isNull(), F.array(F.xxhash64(key))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                    lambda k: F.xxhash64(F.col(key), F.least(block, k), F.greatest(block, k))))
    return rows.join(crowded, key, "left").withColumn("cell", F.explode(cells)).drop("_blocks")


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``cell``, cut anew so that no cell runs over a border and few are small."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= CELL_BATCH_ROWS and held[0]["cell"].iloc[0] != held[-1]["cell"].iloc[-1]:
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
            yield rows.iloc[:whole]
            held = [rows.iloc[whole:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def whole_vectors(rows: DataFrame, column: str, scale: int, shift: int = 0) -> DataFrame:
    """``rows`` whose ``column`` holds only finite numbers x, with ``vector``: every ``floor(scale * x) + shift``."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite).withColumn(
        "vector", F.transform(column, lambda x: F.floor(x.cast("double") * scale) + shift))


def vector_width(vectors: DataFrame) -> int:
    """Components of the longest ``vector``; 0 without rows."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; those with fewer than ``width`` components end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def slot_sums(partials: DataFrame, size: int, dtype) -> np.ndarray:
    """Totals of ``amount`` by ``slot``, a number below ``size``: the sums that tasks found, added up by Spark."""
    found = partials.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(size, dtype)
    total[found["slot"].to_numpy()] = found["amount"].to_numpy()
    return total
