"""Token sequences of fixed length that hold every source in its share.

Documents are dealt over parts of bounded size.  Within a part every source
has a queue of tokens, and a deficit round-robin draws from the queues: each
round credits a source with its share of one sequence, and a source is served
once its credit is worth a run.  What a source is still owed, or was served too
much, is carried from one sequence to the next and from one part to the next.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import zlib
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelscope.llm.common import utf8_size
from labelscope.sources.tables import read_table

LENGTH = 2_048
END_ID = 1
RUN = 256  # tokens a source is owed before it is served, so that pieces don't get small
PART_BYTES = 8 << 20
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 200_000
INNER_SPACE = re.compile(r" (?<=\s )\s")  # a space within a run of white space
LONG_RUN = 50_000
LONG_SPACE = re.compile(r"\s{%d}" % LONG_RUN)  # beyond some 400,000 characters tiktoken's stack overflows


class TextEncoder:
    """Byte-level BPE ids of whole texts, with the ids of frequent words remembered.

    A space next to a character that isn't white space always starts a new token;
    one with white space on both sides, such as no-break spaces or line ends, can
    lie within a token.  A text without the latter can be encoded word by word.
    Tokens that the vocabulary adds, such as a mark for the end of a text, are whole tokens
    where a text has them.  They are named by the JSON form of the vocabulary beside the rank file.
    """

    def __init__(self, rank_file: str):
        self._json_file = os.path.splitext(rank_file)[0] + ".json"
        with open(self._json_file, encoding="utf-8") as file:
            self._added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._any_added = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else None
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode_fast = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks,
                                              special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._json_file)

    def _encode(self, text: str) -> list[int]:
        if len(text) >= LONG_RUN and LONG_SPACE.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._encode_fast(text)

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self._added):
            pieces = self._any_added.split(text)  # every second one is an added token
            return np.concatenate([[self._added[piece]] if i % 2 else self._plain_ids(piece)
                                   for i, piece in enumerate(pieces)]).astype("<u4")
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> np.ndarray:
        if "  " in text or text[-1:] == " " or text[:1] == " " or INNER_SPACE.search(text):
            return np.array(self._encode(text), "<u4")
        first, *words = text.split(" ")
        known = self._words
        out = [np.array(self._encode(first), "<u4").tobytes()]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = np.array(self._encode(" " + word), "<u4").tobytes()
                if len(known) < CACHED_WORDS and len(word) < 40:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")


@lru_cache
def encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(rank_file)


def draw(amounts: list[int], shares: list[float], credits: list[float]) -> list[tuple[int, int]]:
    """Runs ``(source, tokens)`` that empty all queues, by deficit round-robin."""
    left, credit, runs = list(amounts), list(credits), []
    active = [s for s, n in enumerate(left) if n]
    while active:
        scale = LENGTH / sum(shares[s] for s in active)
        done = False
        for s in active:
            credit[s] += shares[s] * scale
            if credit[s] >= min(RUN, left[s]):
                run = min(left[s], int(credit[s]) or 1)
                runs.append((s, run))
                credit[s] -= run
                left[s] -= run
                done |= not left[s]
        if done:
            active = [s for s in active if left[s]]
    return runs


def sequence_starts(tokens: int, length: int = LENGTH) -> np.ndarray:
    """Where sequences start: full ones, then a rest cut at powers of two, which need no padding."""
    full, rest = divmod(tokens, length)
    sizes = [length] * full + [1 << b for b in range(length.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[:-1]


def pack(ids: list[np.ndarray], queues: np.ndarray, shares: list[float], credits: list[float]) -> dict[str, np.ndarray]:
    """Pieces of documents in sequences; ``queues`` has the source number of each document, in order."""
    lengths = np.array([len(x) for x in ids], np.int64)
    starts = np.cumsum(lengths) - lengths
    amounts = np.bincount(queues, lengths, minlength=len(shares)).astype(np.int64)
    runs = np.array(draw(amounts.tolist(), shares, credits), np.int64)
    order = np.argsort(runs[:, 0], kind="stable")  # the runs of a source follow each other in its queue
    sizes = runs[:, 1]
    drawn = np.cumsum(sizes) - sizes  # where each run starts in the output
    queued = np.cumsum(sizes[order]) - sizes[order]  # and in the queues
    run = np.searchsorted(queued, starts, side="right") - 1
    cuts = np.unique(np.concatenate([drawn, sequence_starts(int(lengths.sum())), drawn[order][run] + starts - queued[run]]))
    ends = np.append(cuts[1:], lengths.sum())
    run = np.searchsorted(drawn, cuts, side="right") - 1
    at = np.empty(len(runs), np.int64)
    at[order] = queued
    at = at[run] + cuts - drawn[run]
    doc = np.searchsorted(starts, at, side="right") - 1
    windows = sequence_starts(int(lengths.sum()))
    window = np.searchsorted(windows, cuts, side="right") - 1
    return {"doc": doc, "start": at - starts[doc], "length": ends - cuts, "doc_tokens": lengths[doc],
            "sequence": window, "offset": cuts - windows[window]}


def pack_documents(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """All of ``docs`` in sequences of at most 2,048 tokens, one row per piece of a document.

    A document is its byte-level BPE ids and the end id.  Sources keep their
    share of all bytes in every sequence as far as their queues last.  Null
    texts count as empty and null sources as one source; repeated rows are
    packed each.  ``sequence_id`` is unique over all parts.  With ``with_ids``
    the pieces also carry their token ids.  Parts are packed side by side, so what
    earlier parts leave a source owed is estimated from their bytes, at the part's own
    tokens a byte.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source")
    total = docs.agg(F.sum(utf8_size(F.col("text")) + 1)).first()[0] or 1
    parts = math.ceil(total / PART_BYTES)
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    by_part = docs.groupBy("part", "source").agg(F.sum(utf8_size(F.col("text")) + 1).alias("bytes"))
    all_parts = Window.partitionBy("source")
    before = all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("bytes").over(all_parts) / F.lit(total)
    owed = share * total * F.col("part") / parts - F.coalesce(F.sum("bytes").over(before), F.lit(0))
    # Both sides come from ``docs``; with names of their own, neither side's columns are taken for the other's.
    shares = by_part.select(F.col("part").alias("share_part"), F.col("source").alias("share_source"), "bytes",
                            share.alias("share"), owed.alias("owed"))

    def packed(docs: pa.Table, shares: pa.Table) -> pa.Table:
        encode = encoder(rank_file).ids
        queue = {source: i for i, source in enumerate(shares["share_source"].to_pylist())}
        queues = np.array([queue[source] for source in docs["source"].to_pylist()])
        order = np.argsort(queues, kind="stable")
        docs, queues = docs.take(order), queues[order]
        ids = [np.append(encode(text.as_py()), np.uint32(END_ID)).astype("<u4") for text in docs["text"]]
        tokens_per_byte = sum(map(len, ids)) / sum(shares["bytes"].to_pylist())
        owed = [bytes_ * tokens_per_byte for bytes_ in shares["owed"].to_pylist()]
        pieces = pack(ids, queues, shares["share"].to_pylist(), owed)
        own = [ids[d][s:s + n] for d, s, n in zip(pieces["doc"], pieces["start"], pieces["length"])]
        columns = {
            "doc_id": docs["doc_id"].take(pa.array(pieces["doc"])), "start": pieces["start"], "length": pieces["length"],
            "ids_crc32": np.array([zlib.crc32(x) for x in own], np.int64), "doc_tokens": pieces["doc_tokens"],
            "sequence_id": (docs["part"][0].as_py() << 32) + pieces["sequence"], "offset": pieces["offset"]}
        if with_ids:
            ends = np.concatenate([[0], np.cumsum(pieces["length"])]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(own).view(np.int32))
        return pa.table(columns)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return docs.groupBy("part").cogroup(shares.groupBy("share_part")).applyInArrow(packed, schema)


def vocabulary() -> str:
    """The rank file of the public 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in token sequences for training."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary())
