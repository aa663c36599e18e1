"""Targets against a plain refill, exact word counts per source, and the splitting tree."""

import random
from collections import Counter

from labelscope.llm.mixing import deal_quotas, mix_documents, mixed_corpus
from tests.llm.samples import documents, odd_texts, prose


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight again and again, until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    room, target, left = 1.5 * sum(sizes.values()), {}, set(names)
    while left:
        level = (room - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in left}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= full
    return target


def test_mixture_meets_its_targets(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randint(1, 120)), rng.choice(["a", "a", "a", "b", "é", "z", None])) for i in range(500)]
    rows += [(900 + i, t, "odd") for i, t in enumerate(odd_texts()) if not t or len(t) < 9_000]
    docs = documents(spark, rows)
    found = mix_documents(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == sum(u.words for u in r.uses)
    assert len(found) == len(rows)
    want = plain_targets(sizes)
    for r in found:
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, r.target) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = {(r.doc_id, r.taken) for r in mix_documents(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in found}
    corpus = mixed_corpus(docs)
    assert corpus.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in corpus.collect()) == sum(taken.values())


def test_tree_deals_all_quotas(spark):
    quotas = {1: 40, 2: 1, 4: 300, 5: 9, 9: 60}
    frame = spark.createDataFrame(list(quotas.items()), "number int, quota long")
    for together in (256, 2):  # all sources in one group, and in several
        dealt = deal_quotas(frame, 4, together).collect()
        by_source, by_shard = Counter(), Counter()
        for r in dealt:
            by_source[r.member] += r.quota
            by_shard[r.shard] += r.quota
        assert by_source == quotas and len(dealt) == 16 * len(quotas) and min(r.quota for r in dealt) >= 0
        assert len(by_shard) == 16 and max(by_shard.values()) - min(by_shard.values()) <= 1
        assert len({r.quota for r in dealt if r.member == 4}) > 2  # drawn, not cut evenly


def test_no_rows(spark):
    assert mix_documents(documents(spark, [])).count() == 0
