"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits.  It is cut into three parts; two fingerprints that
differ in at most ``distance`` bits differ in at most ``distance // 3`` bits of
some part.  In each part the codewords of a covering code are the anchors:
every value lies within the code's radius (1) of its own anchor, so two close
values meet at an anchor when each is copied to every anchor that lies within
the radius of a value at most ``distance // 3`` bits away.  Only fingerprints
that share an anchor are compared.

The code is the perfect Hamming code on 15 bits of a part beside its remaining
bits as they are: 2**17 or 2**18 anchors a part, about 15 copies a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.llm.common import meeting_cells, whole_cells
from labelscope.llm.components import connected_components
from labelscope.session import saved
from labelscope.sources.tables import read_table

PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
SHINGLE, SEED, DISTANCE = 4, 42, 4
ANCHOR_ROWS = 20_000  # rows of one anchor that one task compares; a larger anchor is cut into pairs of blocks


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit fingerprint of a text as a signed long; 0 without words.

    Each bit is 1 when it is 1 in over half of the XXH64 values of the word
    shingles.  ASCII capitals count as lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        values = [digest(joined, seed)]
    else:
        values = [digest(joined[i:j - 1], seed) for i, j in zip(starts, ends[shingle - 1:])]
    bits = np.unpackbits(np.array(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def nearest_anchor(values: np.ndarray) -> np.ndarray:
    """Values with their low 15 bits moved to the nearest codeword of the Hamming code."""
    syndrome = np.zeros_like(values)
    for bit in range(15):
        syndrome ^= ((values >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    return values ^ np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))


def anchors(prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Anchor keys of unsigned fingerprints, and the index of the fingerprint of each key."""
    keys, rows = [], []
    for part, (first, width) in enumerate(PARTS):
        value = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        flips = [sum(1 << b for b in bits) for n in range(distance // len(PARTS) + 1)
                 for bits in combinations(range(width), n)]
        near = np.sort(np.stack([nearest_anchor(value ^ np.uint64(f)) for f in flips], axis=1), axis=1)
        new = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
        row, column = np.nonzero(new)
        keys.append(near[row, column] | np.uint64(part << 22))
        rows.append(row)
    return np.concatenate(keys).astype(np.int64), np.concatenate(rows)


def spanning_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join everything close within each key, at most one fewer than its rows.

    Rows are sorted by key.  Each is compared with all others of its key, but
    a link between rows that earlier links already join is left out.
    """
    root, links = np.arange(len(keys)), []

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, step = np.arange(len(keys)), 0
    while len(left):
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        right = left + step
        close = (np.bitwise_count(prints[left] ^ prints[right]) <= distance) & (root[left] != root[right])
        for i, j in zip(left[close], right[close]):
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
        if close.any():
            while (root[root] != root).any():
                root = root[root]
    return links


def close_links(prints: DataFrame, distance: int = DISTANCE, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct longs ``print`` at most ``distance`` bits apart.

    Not every close pair is listed, but the links reach the same components.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            keys, rows = anchors(values.view(np.uint64), distance)
            yield pd.DataFrame({"anchor": keys, "print": values[rows]})

    placed = prints.select("print").mapInPandas(place, "anchor long, print long")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_cells(batches):
            values = batch["print"].to_numpy(np.int64)
            found = spanning_links(batch["cell"].to_numpy(), values.view(np.uint64), distance)
            i, j = np.array(found, np.int64).reshape(-1, 2).T
            yield pd.DataFrame({"a": values[i], "b": values[j]})

    cells = meeting_cells(placed, "anchor", F.xxhash64("print"), anchor_rows).select("cell", "print")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``distance`` bits apart.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Rows are kept as they are,
    repeated ones included; a component whose ids are all null has a null id.
    """
    prints = saved(docs.select("doc_id", _fingerprints("text").alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_links(distinct, distance)).withColumnRenamed("node", "print")
    member = distinct.join(roots, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    member = saved(member)
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(least, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
