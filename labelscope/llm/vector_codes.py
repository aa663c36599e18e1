"""Short codes for vectors: product quantisation with exact integer arithmetic.

Vectors are cut into equal parts, and each part position has a codebook that
rounds of k-means improve.  Chunks of vectors are stored once, in a form that
lets a round leave out most comparisons: the parts of one position, sorted
along a Hilbert curve and cut into flat blocks, each with its bounding box and its
sum.  A round compares the codebook with the boxes first.  An entry that is
further from the whole box than another one is at its furthest can't be nearest to any part in it, so
only a short list of entries is left for a block; a block with one entry left
adds its stored sum without a look at its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.common import as_matrix, slot_sums, vector_width, whole_vectors
from labelscope.operators.lookup import looked_up
from labelscope.session import saved
from labelscope.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK = 64  # parts of a flat block
LARGEST = 1 << 24  # components up to this size have exact distances


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of whole-number ``points`` along a Hilbert curve through their bounding box."""
    n, dims = points.shape[0], min(points.shape[1], 60)
    bits = max(1, min(10, 60 // dims))
    low = points.min(axis=0)
    width = max(1, int((points.max(axis=0) - low).max()))
    axes = [(points[:, i] - low[i]) * ((1 << bits) - 1) // width for i in range(dims)]
    for level in range(bits - 1, 0, -1):  # turn and mirror the sub-cubes of each level into place
        lower = (1 << level) - 1
        for i in range(dims):
            far = (axes[i] >> level & 1).astype(bool)
            swap = np.where(far, 0, (axes[0] ^ axes[i]) & lower)
            axes[0] = axes[0] ^ np.where(far, lower, swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return np.argsort(key, kind="stable")


def flat_blocks(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """The vectors' parts by position in Hilbert order, with the box and the sum of every block."""
    by_part = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    orders = np.stack([hilbert_order(points) for points in by_part])
    values = np.take_along_axis(by_part, orders[:, :, None], axis=1)
    starts = np.arange(0, len(vectors), BLOCK)
    return {"places": orders.astype(np.int32).tobytes(), "values": values.astype(np.int32).tobytes(),
            "low": np.minimum.reduceat(values, starts, axis=1).tobytes(),
            "high": np.maximum.reduceat(values, starts, axis=1).tobytes(),
            "total": np.add.reduceat(values, starts, axis=1).tobytes()}


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per box, which entries can be nearest to a point in it."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = np.maximum(np.maximum(below, above), 0)
    furthest = np.maximum(np.abs(below), np.abs(above))
    return (nearest ** 2).sum(axis=2) <= (furthest ** 2).sum(axis=2).min(axis=1)[:, None]


class StoredChunk:
    """The flat blocks of one chunk, compared with codebooks."""

    def __init__(self, row: dict, parts: int, width: int):
        def array(name, dtype=np.int64):
            return np.frombuffer(row[name], dtype).reshape(parts, -1, width // parts)
        self.places = np.frombuffer(row["places"], np.int32).reshape(parts, -1)
        self.values = array("values", np.int32).astype(np.int64)
        self.low, self.high, self.total = array("low"), array("high"), array("total")

    def lists(self, part: int, entries: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Per block of a part position: its number, its places and the entries left for it."""
        possible = shortlists(self.low[part], self.high[part], entries)
        for block, row in enumerate(possible):
            yield block, slice(block * BLOCK, (block + 1) * BLOCK), np.flatnonzero(row)

    def nearest(self, part: int, places: slice, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest of a few entries; the first one on ties."""
        distances = ((self.values[part, places, None] - entries) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(best)), best]

    def add_to(self, counts: np.ndarray, sums: np.ndarray, codebooks: np.ndarray) -> None:
        """Count the parts nearest to every entry and add them up."""
        for part, entries in enumerate(codebooks):
            for block, places, left in self.lists(part, entries):
                if len(left) == 1:
                    counts[part, left] += len(self.values[part, places])
                    sums[part, left] += self.total[part, block]
                else:
                    best = left[self.nearest(part, places, entries[left])[0]]
                    np.add.at(counts[part], best, 1)
                    np.add.at(sums[part], best, self.values[part, places])

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers, a row per vector and a column per part, and the squared distances added up."""
        codes = np.empty(self.places.shape[::-1], np.uint8)
        errors = np.zeros(len(codes), np.int64)
        for part, entries in enumerate(codebooks):
            for _, places, left in self.lists(part, entries):
                best, distance = self.nearest(part, places, entries[left])
                own = self.places[part, places]
                codes[own, part] = left[best]
                errors[own] += distance
        return codes, errors


def stored_chunks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """``vectors`` as flat blocks, one row per Arrow batch, with their other columns in ``rows``, kept in the shared folder."""
    others = [c for c in vectors.columns if c != "vector"]
    rows = vectors.select(F.struct(*others).alias("row"), "vector")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["vector"], width)
            if np.abs(matrix).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST} have no exact distances")
            columns = {name: pa.array([data], pa.binary()) for name, data in flat_blocks(matrix, parts).items()}
            held = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["row"])
            yield pa.RecordBatch.from_pydict({"rows": held} | columns)

    row_type = rows.schema["row"].dataType.simpleString()
    return saved(rows.mapInArrow(
        chunks, f"rows array<{row_type}>, places binary, values binary, low binary, high binary, total binary"))


def fit_codebooks(chunks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (part, entry, component) after rounds of k-means over all chunks."""
    parts, entries, size = codebooks.shape

    def sums_of(codebooks: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((parts, entries, 1 + size), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    StoredChunk(row, parts, parts * size).add_to(found[:, :, 0], found[:, :, 1:], codebooks)
            yield pa.RecordBatch.from_pydict({"slot": np.arange(found.size), "amount": found.ravel()})
        return sums

    for _ in range(rounds):
        partials = chunks.drop("rows").mapInArrow(sums_of(codebooks), "slot long, amount long")
        found = slot_sums(partials, parts * entries * (1 + size), np.int64).reshape(parts, entries, 1 + size)
        count = found[:, :, :1]
        codebooks = np.where(count > 0, found[:, :, 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks they refer to.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers of at
    most 2**24 in size.  The result has all columns but the vector, ``code`` (an array
    with an entry number per part) and ``error``, the squared distance to the
    vector that the code stands for.  Ties go to the lower entry.  The codebooks
    start as the parts of the vectors with the smallest ids and are an array by part, entry and
    component; there are fewer entries than asked for if there are fewer vectors.  Shorter
    vectors count as if they ended in zeros, as do lengths that the parts don't
    divide.  Null vectors take no part; repeated rows count each.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part")
    vectors = vectors.where(F.col("vector").isNotNull())
    width = max(1, -(-vector_width(vectors) // parts)) * parts
    first = vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    start = as_matrix(first["vector"].combine_chunks(), width).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    chunks = stored_chunks(vectors, parts, width)
    codebooks = fit_codebooks(chunks, start, rounds) if len(first) else start

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                found, errors = StoredChunk(row.drop_columns(["rows"]).to_pylist()[0], parts, width).codes(codebooks)
                ends = pa.array(np.arange(0, found.size + 1, parts, dtype=np.int32))
                code = pa.ListArray.from_arrays(ends, pa.array(found.ravel().astype(np.int16)))
                yield pa.RecordBatch.from_pydict({"row": row["rows"].flatten(), "code": code, "error": errors})

    row_type = chunks.schema["rows"].dataType.elementType.simpleString()
    coded = chunks.mapInArrow(codes, f"row {row_type}, code array<smallint>, error long")
    return coded.select("row.*", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as 16-byte codes, with their errors and those of each label."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", 256)
    coded, codebooks = compress_vectors(rows.select("vec_id", "label", "vector"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    two_digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = saved(coded.select("vec_id", "label", two_digits.alias("code"), "error"))
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    return looked_up(coded, by_label, ["label"], "n").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
