"""Running totals along an ordered column, with a carry from partition to partition.

A window over a whole group (one feature, one scoring run) would sort that group
in one task.  Here all groups are sorted together by range, so that every task
holds one partition and no more.  A first pass finds what each partition
ends with, one row for each; the driver adds those up in order; a second pass
runs through every partition from the total that the earlier ones hand on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.session import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _last_start(group: np.ndarray) -> int:
    """Where the last run of equal groups starts."""
    changes = np.flatnonzero(group[1:] != group[:-1])
    return int(changes[-1]) + 1 if len(changes) else 0


def _amounts(batch: pa.RecordBatch, sums: list[str]) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in sums] or [np.zeros((len(batch), 0), np.int64)])


def _hand_over(ends: list, sums: list[str], following: list[str]) -> dict:
    """Per partition, the totals its first group already has and the row that follows its last one."""
    given, group, total = {}, None, [0] * len(sums)
    for i, end in enumerate(ends):
        same = group is not None and end.first_group == group
        before = total if same else [0] * len(sums)
        after = ends[i + 1] if i + 1 < len(ends) and ends[i + 1].first_group == end.last_group else None
        given[end.part] = before, {c: None if after is None else after.first[c] for c in following}
        whole = end.first_group == end.last_group  # the partition is part of one group
        total = [a + b for a, b in zip(before, end.totals)] if whole else list(end.totals)
        group = end.last_group
    return given


def running_totals(df: DataFrame, keys: list[str], order: str, sums: list[str], following: list[str] = (),
                   descending: bool = False) -> DataFrame:
    """Add ``before_<c>``, the sum of ``c`` over rows of the same group earlier in order, for every whole-number column in ``sums``.

    For every column in ``following`` also add ``next_<c>``, its value on the
    next row of the group; NULL on the last one.  ``df`` must hold at most one row
    per (keys, order) value: aggregate to distinct values first.  With
    ``descending`` the order is from the largest value down.
    """
    following, own = list(following), df.columns
    by = [*keys, F.col(order).desc() if descending else F.col(order).asc()]
    rows = saved(df.repartitionByRange(*by).sortWithinPartitions(*by)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_group", F.xxhash64(*keys) if keys else F.lit(0).cast("long")))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in filter(len, batches):
            group, amounts = batch["_group"].to_numpy(), _amounts(batch, sums)
            if first is None:
                first = batch.slice(0, 1)
                total, last = np.zeros(len(sums), np.int64), group[0]
            start = _last_start(group)
            own = amounts[start:].sum(axis=0, dtype=np.int64)
            total, last = (total + own if not start and group[0] == last else own), group[-1]
        if first is not None:
            yield pa.RecordBatch.from_pydict({
                "part": first["_part"], "first_group": first["_group"], "last_group": pa.array([last]),
                "totals": pa.array([total.tolist()], pa.list_(pa.int64())),
                "first": pa.StructArray.from_arrays([first[c] for c in [*following, "_part"]], [*following, "_part"])})

    first = T.StructType([df.schema[c] for c in following] + [T.StructField("_part", T.IntegerType())])
    found = rows.mapInArrow(ends, f"part int, first_group long, last_group long, totals array<long>, first {first.simpleString()}")
    given = _hand_over(sorted(found.collect(), key=lambda r: r.part), sums, following)  # one row per partition

    out = T.StructType([*df.schema.fields, *[T.StructField(f"before_{c}", T.LongType()) for c in sums],
                        *[T.StructField(f"next_{c}", df.schema[c].dataType) for c in following]])
    names = out.fieldNames()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, last, held = None, None, None

        def finished(batch, before, after):
            """The batch with its new columns; ``after`` has the values that follow its last row."""
            group = batch["_group"].to_numpy()
            columns = [batch[c] for c in own] + [pa.array(before[:, i]) for i in range(len(sums))]
            same = np.append(group[1:] == group[:-1], False)
            for c in following:
                column = pa.concat_arrays([batch[c], pa.array([after[c]], batch[c].type)])
                places = np.arange(1, len(batch) + 1)
                known = same.copy()
                known[-1] = True  # ``after`` is NULL where the group ends
                columns.append(column.take(pa.array(places, mask=~known)))
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in filter(len, batches):
            group, amounts = batch["_group"].to_numpy(), _amounts(batch, sums).astype(np.int64)
            if held is None:
                carry, after = given[batch["_part"][0].as_py()]
                total, last = np.array(carry, np.int64), group[0]
            else:
                same = last == group[0]
                yield finished(*held, {c: batch[c][0].as_py() if same else None for c in following})
                total = total if same else np.zeros(len(sums), np.int64)
            before = np.cumsum(amounts, axis=0) - amounts
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            base = before[starts]
            base[0] = -total
            before -= np.repeat(base, np.diff(np.append(starts, len(group))), axis=0)
            total, last, held = before[-1] + amounts[-1], group[-1], (batch, before)
        if held is not None:
            yield finished(*held, after)

    return rows.mapInArrow(totals, out)
