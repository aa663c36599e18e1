"""Whitening of vectors: their leading components at unit variance.

The covariance is added up over the cluster, centred first.  Its components come
from spectral divide and conquer: the polar factor of the covariance less a
shift is +1 on the directions with more variance than the shift and -1 on
the others.  So it gives a projector onto each of the two subspaces, and the covariance
within a subspace is split again until single directions are left.  The
directions are then sent to all tasks, which whiten their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.common import as_matrix, slot_sums, vector_width, whole_vectors
from labelscope.sources.tables import read_table

COMPONENTS = 8
BLOCK = 4_096  # vectors of one matrix product
LARGEST_LONG = 2.0 ** 63
EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor, by the dynamically weighted Halley iteration in its QR form.

    ``least`` bounds the smallest singular value from below and sets the
    weights; from the rounding unit it reaches 1 in six steps.
    """
    n = len(matrix)
    factor, least = matrix / np.linalg.norm(matrix), EPS
    while abs(1 - least) > 4 * EPS:
        square = least ** 2
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(n)]))[0]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        least = min(1.0, least * (a + b * square) / (1 + c * square))
    return factor


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces above and below a shift within the spectrum; None if all values are equal."""
    n = len(matrix)
    mean = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 8 * EPS * np.linalg.norm(matrix):
        return None
    for move in (0, 0.1, -0.1, 0.01, -0.01, 0.2, -0.2):  # a shift that is itself a value splits nothing
        projector = (polar_factor(matrix - (mean + move * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            break
    else:
        raise ArithmeticError("no shift splits the spectrum")
    basis = projector @ np.random.default_rng(0).standard_normal((n, above))
    for _ in range(2):
        basis = projector @ np.linalg.qr(basis)[0]
    basis = np.linalg.qr(basis, mode="complete")[0]
    return basis[:, :above], basis[:, above:]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    bases = split(matrix) if n > 1 else None
    if bases is None:
        return np.diag(matrix)[:k].copy(), np.eye(n)[:, :k]
    values, vectors = [], []
    for basis in bases:
        if k > 0:
            inner = basis.T @ matrix @ basis
            own, directions = leading_components((inner + inner.T) / 2, k)
            values.append(own)
            vectors.append(basis @ directions)
            k -= len(own)
    return np.concatenate(values), np.hstack(vectors)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know: sizes and sums of the fitted vectors, and their components."""

    n: int
    sums: np.ndarray  # per dimension, exact
    variances: np.ndarray  # per component, falling
    directions: np.ndarray  # a unit column per component
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        return self.n * matrix - self.sums

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) / self.n @ (self.directions / np.sqrt(self.variances))


def _products(vectors: DataFrame, width: int, size: int, values) -> np.ndarray:
    """Sum of outer products of ``values(matrix)``, with ``size`` columns, over all vectors."""
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = values(as_matrix(batch["vector"].slice(start, BLOCK), width))
                found += own.T @ own
        yield pa.RecordBatch.from_pydict({"slot": np.arange(len(upper[0])), "amount": found[upper]})

    rows = vectors.select("vector").dropna()
    found = np.zeros((size, size))
    found[upper] = slot_sums(rows.mapInArrow(partial, "slot long, amount double"), len(upper[0]), float)
    return np.triu(found) + np.triu(found, 1).T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of ``vector``, an array of whole numbers.

    Shorter vectors count as if they ended in zeros, null vectors take no part, repeated rows
    count each.  There are fewer components than asked for where no more have any variance;
    none for an empty table.
    """
    vectors = vectors.where(F.col("vector").isNotNull())
    width = vector_width(vectors)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(width + 1, np.int64)
        for batch in batches:
            found += np.append(as_matrix(batch["vector"], width).sum(axis=0), len(batch))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(width + 1), "amount": found})

    *totals, n = slot_sums(vectors.select("vector").mapInArrow(sums, "slot long, amount long"), width + 1, np.int64).tolist()
    known = Whitening(n, np.array(totals, np.int64), np.empty(0), np.empty((width, 0)), 0.0)
    if not n or not width:
        return known
    covariance = _products(vectors, width, width, lambda x: known.centred(x) / n) / n
    trace = float(np.trace(covariance))
    values, directions = leading_components(covariance, components)
    some = values > 64 * width * EPS * trace
    return Whitening(n, known.sums, values[some], directions[:, some], trace)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity, measured on all of them."""
    k, width = len(fitted.variances), len(fitted.sums)
    if not k:
        return 0.0
    # A column of ones gives the sums next to the products.
    found = _products(vectors, width, k + 1, lambda x: np.column_stack([fitted.apply(x), np.ones(len(x))])) / fitted.n
    mean = found[:k, k]
    return float(np.abs(found[:k, :k] - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, a number per component, and ``deviation`` in place of the vector.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum of the fitted
    ones, exact; null where a long can't hold it.
    """
    others = [c for c in vectors.columns if c != "vector"]
    rows = vectors.where(F.col("vector").isNotNull()).select(F.struct(*others).alias("row"), "vector")
    width, k = len(fitted.sums), len(fitted.variances)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"], width)
            centred = fitted.centred(matrix)
            too_large = (centred.astype(float) ** 2).sum(axis=1) >= LARGEST_LONG * (1 - 1e-9)
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "deviation": pa.array((centred ** 2).sum(axis=1), mask=too_large),
                "whitened": pa.ListArray.from_arrays(ends, pa.array(fitted.apply(matrix).ravel()))})

    return (rows.mapInArrow(whitened, f"row {rows.schema['row'].dataType.simpleString()}, deviation long, whitened array<double>")
            .select("row.*", "deviation", "whitened"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight leading components, one row for each."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = whole_vectors(rows, "embedding", 1_024, 100_000).select("vec_id", "vector")
    fitted = fit_whitening(vectors)
    explained = F.lit((fitted.variances / (fitted.total_variance or 1)).tolist()).cast("array<double>")
    return (whiten(vectors, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(identity_error(vectors, fitted)).alias("identity_error")))
