"""Design rows as NumPy blocks of bounded size, made where the rows are.

Fits go over the same rows many times, so the rows of each partition are turned into blocks
once and kept.  A block has at most ``BLOCK_VALUES`` numbers whatever the
partition holds, and rows never change their partition.  Most columns of a block have few
different values; these are kept as a list and a small code for each row, so that the rows of
large tables stay in memory between the passes.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_VALUES = 1 << 20


# Rows of a design: features ``X`` (a row each), labels ``y`` and groups ``g``, such as folds.
# This module's code travels with the tasks, which could not unpickle a class of its own.
Block = SimpleNamespace


def cut_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``rows`` rows, the last one smaller."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while size + len(batch) >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, rows - size)])
            batch, held, size = batch.slice(rows - size), [], 0
        if len(batch):
            held.append(batch)
            size += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def join_blocks(blocks: list[Block]) -> Block:
    return Block(**{part: np.concatenate([getattr(b, part) for b in blocks]) for part in ("X", "y", "g")})


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
    """The different values of a column and each row's place among them; the column itself where it has too many."""
    coded = column.dictionary_encode(null_encoding="encode")
    values = coded.dictionary.to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) > 1 << 16:
        return column.to_numpy(zero_copy_only=False), None
    return values, coded.indices.to_numpy().astype(np.uint8 if len(values) <= 1 << 8 else np.uint16)


def unpacked(data: bytes) -> Block:
    """The block of packed columns: features, label, group."""
    intercept, columns, y, g = pickle.loads(data)
    X = np.ones((intercept + len(columns), len(g)))  # a column's values side by side: they are written several times as fast
    for i, (values, codes) in enumerate(columns):
        X[intercept + i] = values if codes is None else values[codes]
    return Block(X=X.T, y=y[0] if y[1] is None else y[0][y[1]], g=g)


def design_blocks(design: DataFrame, features: list[str], label: str, group: str | None = None,
                  intercept: bool = False) -> RDD:
    """The rows of ``design`` as an RDD of blocks, kept until it is unpersisted.

    With ``intercept`` the first column of ``X`` is 1; without a ``group`` all rows are in group 0.
    """
    columns = [*features, label]
    rows = design.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)],
                         (F.col(group) if group else F.lit(0)).cast("int").alias("g"))
    size = max(1, BLOCK_VALUES // (len(columns) + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut_batches(batches, size):
            *features, y = (packed(table.column(i).combine_chunks()) for i in range(len(columns)))
            data = pickle.dumps((int(intercept), features, y, table["g"].to_numpy()), protocol=5)
            yield pa.RecordBatch.from_pydict({"block": pa.array([data], pa.binary())})

    kept = rows.mapInArrow(blocks, "block binary").rdd.map(lambda r: bytes(r.block)).persist(StorageLevel.MEMORY_AND_DISK)
    found = kept.map(unpacked)
    found.unpersist = kept.unpersist  # what is kept are the packed blocks
    return found


def block_sums(blocks: RDD, of_block, add):
    """``of_block`` of every block, added up; None without blocks."""
    found = blocks.map(of_block)
    found = found.mapPartitions(lambda part: _reduced(part, add))
    # A tree of additions only pays off with many partitions; it adds a stage.
    return found.treeAggregate(None, lambda a, b: _both(a, b, add), lambda a, b: _both(a, b, add),
                               depth=2 if blocks.getNumPartitions() > 64 else 1)


def _both(a, b, add):
    return b if a is None else a if b is None else add(a, b)


def _reduced(part, add):
    total = None
    for own in part:
        total = _both(total, own, add)
    return [] if total is None else [total]
