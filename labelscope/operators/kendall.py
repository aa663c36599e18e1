"""Kendall's tau-b for every pair of columns, exact or within a bound, also by group.

A pair of columns needs S, its concordant less its discordant row pairs.  Rows
are reduced to joint counts of ranks (x, y, w).  Each column's ranks are cut into
buckets of equally many rows (equal values share a bucket), and

    S = S(grid) + sum S(x stripe) + sum S(y stripe) - sum S(cell)

where S(grid) counts the row pairs that differ in both buckets, from the
counts of the grid; a stripe holds the points of one x or y bucket and a cell
those of one pair of buckets.  Every term is over a bounded group of points,
and inversions are counted as in a merge sort, for many groups at a time.  The approximate
matrix keeps only S(grid), with exact ties; its error is at most the share of
row pairs that fall in one bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators.ranks import ranked_rows
from labelscope.session import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_BUCKETS, GRID_BUCKETS = 256, 1_024
COUNTED_ROWS = 200_000  # rows or points that a task holds at a time, about
MISSING = -1  # in place of the rank of a missing value


def smaller_before(groups: np.ndarray, ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per point, the weight of the points before it in its group that have a smaller rank.

    Groups are contiguous.  Merge sort from the top: points that agree in the higher bits of their rank
    form a run; within a run those with the next bit set come after those without in rank, and
    running sums tell how many of the latter stand before them.  Every bit takes one pass.
    """
    found = np.zeros(len(ranks), np.int64)
    order, runs = np.arange(len(ranks)), groups
    for bit in range(int(ranks.max(initial=0)).bit_length() - 1, -1, -1):
        upper = ranks[order] >> bit & 1
        lower_weight = np.where(upper == 0, weights[order], 0)
        before = np.cumsum(lower_weight) - lower_weight
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        base = np.repeat(before[starts], np.diff(np.append(starts, len(runs))))
        found[order] += np.where(upper == 1, before - base, 0)
        runs = np.cumsum(np.append(0, runs[1:] != runs[:-1])) * 2 + upper
        moved = np.argsort(runs, kind="stable")
        order, runs = order[moved], runs[moved]
    return found


def pair_scores(groups: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per point, its weight times that of the points of its group before it in x, those with a smaller y less those with a larger one."""
    out = np.zeros(len(x), np.int64)
    for sign, rank in ((1, y), (-1, -y)):
        order = np.lexsort((-rank, x, groups))  # of equal x, none with a smaller rank comes first
        dense = np.unique(rank, return_inverse=True)[1]
        out[order] += sign * weights[order] * smaller_before(groups[order], dense[order], weights[order])
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches in which equal ``key`` are adjacent, joined and cut anew so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= COUNTED_ROWS:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            changes = np.flatnonzero(keys[1:] != keys[:-1])
            if len(changes):
                yield table.slice(0, changes[-1] + 1)
                table = table.slice(changes[-1] + 1)
            held = table.to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def coded(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a column and each row's place among them."""
    found = pa.array(column).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


def cell_counts(cells: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers below ``n_cells`` in ``cells`` and how often each occurs; without a sort where there are few."""
    if n_cells > 4 * len(cells):
        return np.unique(cells, return_counts=True)
    n = np.bincount(cells, minlength=n_cells)
    found = np.flatnonzero(n)
    return found, n[found]


def joint_counts(ranked: DataFrame, width: int, incomplete: list[int], buckets: int | None) -> DataFrame:
    """(by, size, a, b, tie, x, y, w): how often two columns have ranks x and y.

    With ``buckets``, x and y are buckets.  Rows with ``tie`` hold how often column ``a`` has rank x
    where ``b`` has a value; there is one such ``b`` besides ``a`` itself for each of ``incomplete``.
    """
    by_type = ranked.schema["by"].dataType.simpleString()

    def counted(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        by = rows["by"].combine_chunks().dictionary_encode(null_encoding="encode")
        group, row_size = by.indices.to_numpy().astype(np.int64), rows["size"].to_numpy()
        size = np.zeros(len(by.dictionary), np.int64)
        size[group] = row_size
        ranks = [rows[f"c{i}"].combine_chunks().fill_null(MISSING).to_numpy() for i in range(width)]
        exact = [coded(r) for r in ranks]
        coarse = [coded(np.where(r == MISSING, MISSING, r * buckets // (2 * row_size + 1))) for r in ranks] if buckets else exact

        def batch(a, b, tie, own_x, own_y, known=slice(None)):
            (xs, x), (ys, y) = own_x, own_y
            cells, n = cell_counts((group[known] * len(xs) + x[known]) * len(ys) + y[known], len(size) * len(xs) * len(ys))
            cells, at_y = np.divmod(cells, len(ys))
            at_group, at_x = np.divmod(cells, len(xs))
            full = np.flatnonzero((xs[at_x] != MISSING) & (ys[at_y] != MISSING))
            at_group, at_x, at_y, n = (part[full] for part in (at_group, at_x, at_y, n))
            return pa.RecordBatch.from_pydict({
                "by": by.dictionary.take(pa.array(at_group)), "size": size[at_group], "a": np.full(len(n), a, np.int32),
                "b": np.full(len(n), b, np.int32), "tie": np.full(len(n), tie), "x": xs[at_x], "y": ys[at_y], "w": n.astype(np.int64)})

        none = np.zeros(1, np.int64), np.zeros(len(rows), np.int64)
        for a in range(width):
            for b in range(a + 1, width):
                yield batch(a, b, False, coarse[a], coarse[b])
            for b in {a, *incomplete}:
                yield batch(a, b, True, exact[a], none, slice(None) if a == b else ranks[b] != MISSING)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for own in filter(len, batches):
            held.append(own)
            if sum(map(len, held)) >= COUNTED_ROWS:
                yield from counted(pa.Table.from_batches(held))
                held = []
        if held:
            yield from counted(pa.Table.from_batches(held))

    rows = ranked.mapInArrow(counts, f"by {by_type}, size long, a int, b int, tie boolean, x long, y long, w long")
    return rows.groupBy("by", "size", "a", "b", "tie", "x", "y").agg(F.sum("w").alias("w"))


def concordance(points: DataFrame) -> DataFrame:
    """(by, a, b, s): the sum of S over the groups of ``points`` (by, a, b, part, cell, x, y, w).

    A group is a ``part`` of a pair of columns.  Where ``cell`` isn't negative, the S within each cell of the
    group is taken off.
    """
    by_type = points.schema["by"].dataType.simpleString()
    keyed = points.withColumn("key", F.xxhash64("by", "a", "b", "part"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, cell, x, y, w = (table[c].to_numpy() for c in ("key", "cell", "x", "y", "w"))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
            s = pair_scores(group, x, y, w)
            inner = np.flatnonzero(cell >= 0)
            if len(inner):
                s[inner] -= pair_scores(group[inner] * (int(cell.max()) + 1) + cell[inner], x[inner], y[inner], w[inner])
            first = table.take(pa.array(starts)).combine_chunks()
            yield pa.RecordBatch.from_pydict({**{c: first[c].combine_chunks() for c in ("by", "a", "b")}, "s": np.add.reduceat(s, starts)})

    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(scores, f"by {by_type}, a int, b int, s long").groupBy("by", "a", "b").agg(F.sum("s").alias("s")))


def kendall_table(df: DataFrame, columns: list[str], by: str | None = None, exact: bool = True,
                  buckets: int | None = None) -> DataFrame:
    """(by, feature_a, feature_b, n, corr) for every ordered pair of columns, within each value of ``by``.

    ``n`` is the number of rows of the group.  Rows that lack either value are skipped for the pair.  ``corr`` is
    NULL where a column has fewer than two different values.  Pairs are symmetric and the diagonal is 1.
    """
    buckets = buckets or (EXACT_BUCKETS if exact else GRID_BUCKETS)
    width = len(columns)
    ranked = saved(ranked_rows(df, columns, by))
    known = ranked.agg(F.count("*"), *[F.count(f"c{i}") for i in range(width)]).first()
    joint = saved(joint_counts(ranked, width, [i for i in range(width) if known[i + 1] < known[0]], None if exact else buckets))
    points = joint.where("not tie")
    if exact:
        place = [F.floor(F.col(c) * buckets / (2 * F.col("size") + 1)).cast("long") for c in "xy"]
        points = points.select("by", "a", "b", "x", "y", "w", place[0].alias("bx"), place[1].alias("by_y"))
        grid = points.groupBy("by", "a", "b", "bx", "by_y").agg(F.sum("w").alias("w"))
        parts = [grid.select("by", "a", "b", F.lit(-1).cast("long").alias("part"), F.lit(-1).cast("long").alias("cell"),
                             F.col("bx").alias("x"), F.col("by_y").alias("y"), "w"),
                 points.select("by", "a", "b", F.col("bx").alias("part"), F.col("by_y").alias("cell"), "x", "y", "w"),
                 points.select("by", "a", "b", (F.col("by_y") + buckets).alias("part"), F.lit(-1).cast("long").alias("cell"), "x", "y", "w")]
        points = parts[0].unionByName(parts[1]).unionByName(parts[2])
    else:
        points = points.select("by", "a", "b", F.lit(-1).cast("long").alias("part"), F.lit(-1).cast("long").alias("cell"), "x", "y", "w")
    w = F.col("w").cast("double")
    ties = joint.where("tie").groupBy("by", "a", "b").agg(F.sum("w").alias("n"), F.sum(w * (w - 1) / 2).alias("t"), F.max("size").alias("size"))
    terms = (ties.select("by", "a", "b", F.lit(True).alias("tie"), "n", "t", "size")
             .unionByName(concordance(points).select("by", "a", "b", F.lit(False).alias("tie"), F.lit(0).cast("long").alias("n"),
                                                     F.col("s").cast("double").alias("t"), F.lit(0).cast("long").alias("size"))))

    def matrix(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The matrix of one group, from its terms: at most two for each pair of columns."""
        tied = {(r.a, r.b): (r.n, r.t) for r in rows[rows["tie"]].itertuples()}
        scores = {(r.a, r.b): r.t for r in rows[~rows["tie"]].itertuples()}
        out = []
        for a in range(width):
            for b in range(width):
                i, j = min(a, b), max(a, b)
                n, tx = tied.get((i, j), tied.get((i, i), (0, 0.0)))
                _, ty = tied.get((j, i), tied.get((j, j), (0, 0.0)))
                untied = [n * (n - 1) / 2 - t for t in (tx, ty)]
                corr = None
                if min(untied) > 0 and tied.get((j, j), (0, 0))[0]:
                    corr = 1.0 if a == b else max(-1.0, min(1.0, scores.get((i, j), 0.0) / (untied[0] * untied[1]) ** 0.5))
                out.append((key[0], columns[a], columns[b], int(rows["size"].max()), corr))
        return pd.DataFrame(out, columns=["by", "feature_a", "feature_b", "n", "corr"])

    by_type = ranked.schema["by"].dataType.simpleString()
    return terms.groupBy("by").applyInPandas(matrix, f"by {by_type}, feature_a string, feature_b string, n long, corr double")
