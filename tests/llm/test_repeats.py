"""Removed bytes against a plain count of all strings."""

import hashlib
import random
from collections import Counter

import pandas as pd

from labelscope.llm import repeats
from labelscope.llm.repeats import without_repeats
from tests.llm.samples import documents, odd_texts, prose

LENGTH = 60


def plain(texts):
    """Bytes, removed bytes, removed runs and hash of the rest, by counting every string of the length."""
    raws = [(t or "").encode() for t in texts]
    found = Counter(raw[i:i + LENGTH] for raw in raws for i in range(len(raw) - LENGTH + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if found[raw[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((len(raw), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


def repeating_texts(rng):
    """Made-up texts that share passages with edits, hold them twice, or repeat one line."""
    passages = [prose(rng, 30) for _ in range(6)] + ["é ü ß " * 12, "line of a notice\n" * 9, "ab" * 70]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages) if rng.random() < 0.5 else prose(rng, rng.randint(1, 30))
            if rng.random() < 0.5:
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice("xyz") + passage[at + 1:]
            parts.append(passage[rng.randint(0, 20):])
        texts.append(" ".join(parts))
    return texts


def check(spark, texts):
    found = without_repeats(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), LENGTH).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert len(found) == len(texts)
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_equals_the_plain_count(spark):
    check(spark, repeating_texts(random.Random(12)) + [t for t in odd_texts() if not t or len(t) < 20_000] + ["q" * 500])


def test_crowded_anchors_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CELL_ROWS", 5)
    check(spark, repeating_texts(random.Random(13)))


def test_long_texts_are_searched_in_pieces(monkeypatch):
    text = prose(random.Random(5), 300)

    def starts():
        """The anchor's hash and distance for every start of a string."""
        out = {}
        for r in next(repeats.find_runs(iter([pd.DataFrame({"row": [1], "text": [text]})]), LENGTH)).itertuples():
            first = r.place >> 32
            for start in range(first, first + (r.place >> 16 & 0xFFFF) + 1):
                out[start] = (r.key, first + (r.place & 0xFFFF) - start)
        return out

    whole = starts()
    assert sorted(whole) == list(range(len(text.encode()) - LENGTH + 1))
    monkeypatch.setattr(repeats, "PIECE", 1 << 8)
    assert starts() == whole


def test_repeated_rows_and_no_rows(spark):
    text = prose(random.Random(1), 90)
    found = without_repeats(documents(spark, [(1, text, "a"), (1, text, "a"), (None, text[:80] + "?", None)]), LENGTH).collect()
    assert sorted((r.doc_id or 0, r.text, r.size) for r in found) == [(0, "?", 7), (1, "", 7), (1, "", 7)]
    assert without_repeats(documents(spark, []), LENGTH).count() == 0


def test_a_column_named_row_stays(spark):
    docs = documents(spark, [(1, "short", "a")]).withColumnRenamed("source", "row")
    assert without_repeats(docs, LENGTH).select("doc_id", "text", "row", "size").first() == (1, "short", "a", 7)
