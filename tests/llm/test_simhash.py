"""Fingerprints against a plain rule, and components against all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from labelscope.llm.components import connected_components
from labelscope.llm.simhash import anchors, close_links, fingerprint, near_duplicates
from tests.llm.samples import documents, odd_texts, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))
    return value - (value >> 63 << 64)


def plain_components(values, distance):
    root = {v: v for v in values}
    todo = set(values)
    while todo:
        group, queue = set(), [todo.pop()]
        while queue:
            v = queue.pop()
            group.add(v)
            near = {w for w in todo if ((v ^ w) & (2**64 - 1)).bit_count() <= distance}
            todo -= near
            queue += near
        root.update(dict.fromkeys(group, min(group)))
    return root


def test_fingerprint_equals_the_plain_rule(spark):
    texts = odd_texts() + [prose(random.Random(i), i) for i in range(1, 40)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    native = spark.createDataFrame([("the an er ing",)], "t string").select(F.xxhash64("t")).first()[0]
    assert fingerprint("The AN er\ning") == native


def test_close_values_always_share_an_anchor():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a = int(rng.integers(0, 2**63))
        b = a
        for bit in rng.choice(64, 4, replace=False):
            b ^= 1 << int(bit)
        keys, rows = anchors(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_links_reach_what_all_pairs_reach(spark):
    rng = random.Random(9)
    values = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):  # chains of close values, so that groups grow past the distance
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.append(value - (value >> 63 << 64))
    frame = spark.createDataFrame([(v,) for v in set(values)], "print long")
    for anchor_rows in (20_000, 7):  # with and without anchors that are cut into blocks
        roots = {r.node: r.root for r in connected_components(close_links(frame, 4, anchor_rows)).collect()}
        want = plain_components(set(values), 4)
        assert {v: roots.get(v, v) for v in want} == want


def test_near_duplicates_with_odd_rows(spark):
    text = prose(random.Random(2), 400)
    rows = [(i, t, None) for i, t in enumerate(odd_texts())] + [(50, text, "a"), (50, text, "a"), (51, text + " end", "a"),
                                                               (None, text, "a")]
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    group = {}
    for r in found:
        group.setdefault(r.doc_id, r.component_id)
    assert group[1] == group[2] == group[3] == 0  # no words: one group
    assert group[11] == 10 and group[51] == 50 and group[None] == 50 and group[9] == 9
    assert near_duplicates(documents(spark, [])).count() == 0
