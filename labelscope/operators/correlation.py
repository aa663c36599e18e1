"""Correlation matrices: Pearson, Spearman and Kendall tau-b, as long tables.

Results are (feature_a, feature_b, corr) for every ordered pair, diagonal
included.  Each unordered pair is computed once and mirrored, so the matrix is
exactly symmetric; the diagonal of a non-constant column is exactly 1 and a
constant column gives NULL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.kendall import kendall_table
from labelscope.operators.ranks import ranked_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pairs(columns: list) -> list:
    return [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]


def _mirror(spark: SparkSession, columns: list, values: dict, constant: set) -> DataFrame:
    """Long matrix from upper-triangle values; diagonal 1 unless the column is constant."""
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if a in constant or b in constant:
                v = None
            elif i == j:
                v = 1.0
            else:
                v = values.get((min(i, j), max(i, j)))
            rows.append((a, b, v))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def products(df: DataFrame, columns: list, centres: list) -> np.ndarray:
    """Sums of products over all rows, columns less their ``centres``: (3, column, column).

    The first layer counts the rows in which both columns have a value, the second adds up the first column over
    those rows, the third the products.  Tasks multiply blocks of rows; Spark adds up what they find.
    """
    width, centre = len(columns), np.array(centres)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((3, width, width))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - centre
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype(float)
            found += np.stack([known.T @ known, x.T @ known, x.T @ x])
        yield pa.RecordBatch.from_pydict({"slot": np.arange(found.size), "amount": found.ravel()})

    sums = (df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(partial, "slot long, amount double")
            .groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow())
    found = np.zeros(3 * width * width)
    found[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return found.reshape(3, width, width)


def pearson_matrix(df: DataFrame, columns: list) -> DataFrame:
    """Sample covariance over the product of sample standard deviations; rows that lack a value are skipped."""
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    row = df.agg(*[f(value[c]) for c in columns for f in (F.avg, F.min, F.max)]).first()
    constant = {c for i, c in enumerate(columns) if row[3 * i + 1] is None or row[3 * i + 1] == row[3 * i + 2]}
    n, sums, squares = products(df, columns, [row[3 * i] or 0.0 for i in range(len(columns))])
    with np.errstate(invalid="ignore", divide="ignore"):
        covariance = (squares - sums * sums.T / n) / (n - 1)
        spread = np.sqrt(np.diag(covariance))
        corr = np.clip(covariance / np.outer(spread, spread), -1.0, 1.0)
    values = {(i, j): float(corr[i, j]) for i, j in _pairs(columns) if n[i, j] > 1 and np.isfinite(corr[i, j])}
    return _mirror(df.sparkSession, columns, values, constant)


def spearman_matrix(df: DataFrame, columns: list) -> DataFrame:
    """Pearson correlation of mid-rank columns."""
    ranked = ranked_rows(df, columns)
    return pearson_matrix(ranked.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)]), columns)


def kendall_matrix(df: DataFrame, columns: list, buckets: int | None = None) -> DataFrame:
    """Exact Kendall tau-b for every pair of columns."""
    return kendall_table(df, columns, buckets=buckets).select("feature_a", "feature_b", "corr")


def kendall_matrix_approx(df: DataFrame, columns: list, buckets: int | None = None) -> DataFrame:
    """Kendall tau-b from bucket counts only: exact ties, concordance of pairs in different buckets."""
    return kendall_table(df, columns, exact=False, buckets=buckets).select("feature_a", "feature_b", "corr")


def mask_correlations(matrix: DataFrame, columns: list, source: dict) -> DataFrame:
    """Zero the diagonal, the upper triangle and pairs of indicators of one source feature.

    ``source`` maps an indicator column to the feature it encodes; other
    columns are their own source, so two different columns share a source
    only when both encode the same feature.
    """
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    src = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(source.get(c, c)))])
    masked = ((pos[F.col("feature_a")] <= pos[F.col("feature_b")])
              | (src[F.col("feature_a")] == src[F.col("feature_b")]))
    return matrix.select("feature_a", "feature_b", F.when(masked, F.lit(0.0)).otherwise(F.col("corr")).alias("corr"))
