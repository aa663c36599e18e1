"""Removal of long byte strings that occur more than once in a corpus.

The positions that can hold a repeat are found first.  Every string of the
given length has an anchor: the place in it where a hash of 32 bytes is
smallest.  Equal strings have equal anchors, so only passages around an anchor
that occurs twice can repeat.  Passages that are equal as a whole are settled
by a count; one of each different kind goes on.

Those passages, which come from all partitions, are laid under one another at
their anchor and ordered by suffix with a merged Burrows-Wheeler transform.
The interleave of the passages is refined column by column from right to left:
one stable partition by the preceding character turns the order of the
suffixes at a column into that at the column before it, and the lengths of
common prefixes follow from those of the column just done.  No suffix is
sorted anew.  Neighbours with a common prefix of the full length are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.llm.common import meeting_cells, whole_cells
from labelscope.session import saved
from labelscope.sources.tables import read_table

LENGTH = 200  # bytes of the shortest repeat
GRAM = 32  # bytes that an anchor's hash covers
PIECE = 1 << 17  # bytes of a text that are searched for anchors at once
CELL_ROWS = 20_000
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, modulo 2**64."""
    size = PIECE + LENGTH
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, f, np.uint64))])
                 for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def _slide_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - width + done], values[width - done:]) if width > done else values


def anchored_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts of strings that share an anchor, over a text of at most ``PIECE`` starts.

    Returns the anchor's hash, the hash of the passage that the run's strings
    cover, and the run's first start, last start and anchor position.
    """
    grams = text.astype(np.uint64)
    for shift in (1, 2, 4):
        grams = grams[:-shift] | (grams[shift:] << np.uint64(8 * shift))
    size = len(text) - GRAM + 1
    hashed = grams[:size] * np.uint64(_FACTOR)
    for place in range(8, GRAM, 8):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + grams[place:place + size]
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    hashed ^= hashed >> np.uint64(30)
    low = np.uint64(2 * PIECE - 1)  # the position breaks ties, so the first of equal hashes is the anchor
    least = _slide_minimum((hashed & ~low) | np.arange(size, dtype=np.uint64), length - GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    anchor = (least[first] & low).astype(np.int64)
    powers, inverse = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[:len(text)])])
    passage = (sums[last + length] - sums[first]) * inverse[first] + (anchor - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return hashed[anchor], passage, first, last, anchor


def find_runs(rows: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The anchored runs of every text in ``rows`` of ``row`` and ``text``.

    ``place`` packs a run's first start and, from there, its last start and its anchor.
    """
    for batch in (whole.iloc[i:i + 1_000] for whole in rows for i in range(0, len(whole), 1_000)):
        found = [[], [], [], [], [], []]
        for row, text in zip(batch["row"], batch["text"]):
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            for at in range(0, len(raw) - length + 1, PIECE):
                key, passage, first, last, anchor = anchored_runs(raw[at:at + PIECE + length - 1], length)
                for column, values in zip(found, (key, passage, np.full(len(key), row), first + at, last + at, anchor + at)):
                    column.append(values)
        if found[0]:
            key, passage, row, first, last, anchor = map(np.concatenate, found)
            yield pd.DataFrame({"key": key.view(np.int64), "passage": passage.view(np.int64), "row": row,
                                "place": first << 32 | (last - first) << 16 | (anchor - first)})


def merged_repeats(cells: np.ndarray, passages: list[bytes], anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage numbers and starts of all strings of ``length`` that another place in the cell has at the same anchor.

    ``cells`` is sorted; ``anchors`` has each passage's anchor position.
    """
    sizes = np.array([len(p) for p in passages], np.int64)
    joined = np.frombuffer(b"".join(passages), np.uint8)
    zero = np.cumsum(sizes) - sizes + anchors  # where column 0 of each passage lies
    left, right = -anchors, sizes - anchors
    _, group = np.unique(cells, return_inverse=True)
    order, common = np.zeros(0, np.int64), np.zeros(0, np.int64)  # suffix order, and common prefix with the one before
    entering = {column: np.flatnonzero(right == column) for column in np.unique(right)}
    ending = set(np.unique(left).tolist())
    found = []
    for column in range(int(right.max()) - 1, int(left.min()) - 1, -1):
        if column + 1 in ending:  # passages that have no column this far left
            keep = left[order] <= column
            kept = np.flatnonzero(keep)
            if len(kept):
                before = np.concatenate([[0], kept[:-1] + 1])
                common = _range_minimum(common, before, kept + 1)
            order = order[kept]
            common = common[:len(order)]
        new = entering.get(column + 1)
        if new is not None:  # an empty suffix comes first and has nothing in common
            order, common = np.concatenate([new, order]), np.concatenate([np.zeros(len(new), np.int64), common])
            common[len(new):len(new) + 1] = 0
        if not len(order):
            continue
        symbol = group[order] * 256 + joined[zero[order] + column]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        same = np.concatenate([[False], symbol[1:] == symbol[:-1]])
        at = np.flatnonzero(same)
        prefix = np.zeros(len(order), np.int64)
        if len(at):
            prefix[at] = 1 + _range_minimum(common, moved[at - 1] + 1, moved[at] + 1)
        order, common = order[moved], prefix
        long = common >= length
        if long.any():
            long[:-1] |= long[1:]
            hit = order[long]
            found.append((hit, column + anchors[hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _range_minimum(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Minimum of ``values[start:stop]`` for each pair; no range is empty."""
    ends = np.column_stack([start, stop]).ravel()
    return np.minimum.reduceat(np.append(values, 0), ends)[::2]


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``row``, ``first`` and ``last`` start.

    ``texts`` has ``row``, a long that names a text, and ``text`` without nulls.
    """
    runs = texts.where(F.octet_length("text") >= length).select("row", "text").mapInPandas(
        lambda rows: find_runs(rows, length), "key long, passage long, row long, place long")
    keys = (runs.groupBy("key").agg(F.count("*").alias("n"), (F.min("passage") != F.max("passage")).alias("mixed"))
            .where("n > 1").select("key", "mixed"))
    keys = saved(keys.coalesce(1 << 20))  # forgets how the keys lie, so that the join can split a frequent key's rows
    hits = saved(runs.join(keys, "key"))
    kinds = saved(hits.where("mixed").groupBy("key", "passage").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("one")).select("key", "passage", "n", "one.*"))
    equal = hits.where("not mixed").select("row", "place").union(
        hits.where("mixed").join(kinds.where("n > 1").select("key", "passage"), ["key", "passage"]).select("row", "place"))
    first = F.shiftright("place", 32)
    equal = equal.select("row", first.alias("first"), (first + F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))).alias("last"))

    def cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            out = []
            for row, text, found in zip(batch["row"], batch["text"], batch["found"]):
                raw = text.encode("utf-8", "surrogatepass")
                for kind in found:
                    first, last, anchor = kind["place"] >> 32, kind["place"] >> 16 & 0xFFFF, kind["place"] & 0xFFFF
                    out.append((kind["cell"], row, first, anchor, kind["alone"], raw[first:first + last + length]))
            yield pd.DataFrame(out, columns=["cell", "row", "first", "anchor", "alone", "passage"])

    def merge(passages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_cells(passages):
            item, start = merged_repeats(batch["cell"].to_numpy(), batch["passage"].tolist(), batch["anchor"].to_numpy(np.int64), length)
            asked = batch["alone"].to_numpy(bool)[item]
            order = np.lexsort((start[asked], item[asked]))
            item, start = item[asked][order], start[asked][order]
            new = np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1)])[:len(item)]
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(item))[:len(begin)] - 1
            base = batch["first"].to_numpy(np.int64)[item[begin]]
            yield pd.DataFrame({"row": batch["row"].to_numpy()[item[begin]], "first": base + start[begin], "last": base + start[end]})

    cells = meeting_cells(kinds, "key", F.xxhash64("row", "place"), CELL_ROWS)
    wanted = cells.groupBy("row").agg(F.collect_list(F.struct("cell", "place", (F.col("n") == 1).alias("alone"))).alias("found"))
    passages = texts.join(wanted, "row").select("row", "text", "found").mapInPandas(
        cut, "cell long, row long, first long, anchor int, alone boolean, passage binary")
    merged = passages.repartition("cell").sortWithinPartitions("cell").mapInPandas(merge, "row long, first long, last long")
    return equal.union(merged)


def removed_spans(starts: list, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that strings at ``starts``, pairs of first and last start, cover."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``text`` cut and with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte is removed that lies in a string of ``length`` UTF-8 bytes which
    also starts anywhere else, in the same text or another; all copies go, and
    repeats are judged on the texts as given.  Null texts count as empty.
    Repeated rows are copies of each other.  A character that loses part of its
    bytes is left out of the new text, but the hash is that of all kept bytes.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_text_row", F.xxhash64("doc_id", "text"))
    parts = (repeated_starts(docs.select(F.col("_text_row").alias("row"), "text"), length).groupBy("row")
             .agg(F.collect_set(F.struct("first", "last")).alias("_starts")).withColumnRenamed("row", "_row"))
    fields = [("text", T.StringType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()),
              ("kept_sha256", T.StringType())]

    @F.pandas_udf(T.StructType([T.StructField(*field) for field in fields]))
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, starts):
            raw = text.encode("utf-8", "surrogatepass")
            spans = [] if found is None else removed_spans([(s["first"], s["last"]) for s in found], length)
            kept, at = [], 0
            for first, last in spans:
                kept.append(raw[at:first])
                at = last
            rest = b"".join([*kept, raw[at:]]) if spans else raw
            out.append((rest.decode("utf-8", "ignore") if spans else text, len(raw), len(raw) - len(rest), len(spans),
                        hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(out, columns=[name for name, _ in fields])

    joined = docs.join(parts, docs["_text_row"] == parts["_row"], "left").withColumn("_c", cut.asNondeterministic()("text", "_starts"))
    return joined.withColumns({name: F.col(f"_c.{name}") for name, _ in fields}).drop("_c", "_starts", "_row", "_text_row")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What of every document is left once all repeats of 200 bytes are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
