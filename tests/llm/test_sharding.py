"""Shards hold every row once, without gaps, and near equal sizes."""

import random
from collections import Counter, defaultdict

from labelscope.llm import sharding
from labelscope.llm.sharding import shard_documents
from tests.llm.samples import documents, odd_texts, prose


def test_balanced_gapless_and_repeatable(spark):
    rng = random.Random(8)
    hot = prose(rng, 120)
    rows = [(i, hot if i % 3 == 0 else prose(rng, rng.randint(1, 300)), "s") for i in range(3_000)]
    rows += [(5_000 + i, t, None) for i, t in enumerate(odd_texts()) if not t or len(t) < 1_000] + [(1, "twice", "s")] * 2
    docs = documents(spark, rows)
    found = shard_documents(docs, 6).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    slots, sizes, texts = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        texts[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(6))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert sum(len(s) > 1 for s in texts.values()) <= 3  # only texts in the hot text's bucket are split
    again = shard_documents(docs.repartition(5), 6).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in again) == sorted((r.doc_id, r.shard, r.slot) for r in found)


def test_no_rows(spark):
    assert shard_documents(documents(spark, []), 4).count() == 0


def test_only_groups_that_are_too_large_are_torn(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKETS_PER_SHARD", 1)  # so that small groups share a bucket with the large one
    rows = [(i, "the same long text " * 5, "a") for i in range(600)] + [(1_000 + i, f"text {i % 40}", "b") for i in range(400)]
    placed = defaultdict(set)
    sizes = Counter()
    texts = {r[0]: r[1] for r in rows}
    for r in shard_documents(documents(spark, rows), 4).collect():
        placed[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert len(placed.pop("the same long text " * 5)) > 1
    assert all(len(shards) == 1 for shards in placed.values())
    assert max(sizes.values()) < 1.3 * min(sizes.values())
