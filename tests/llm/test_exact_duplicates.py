"""Groups of equal texts against a plain dictionary."""

import hashlib
import random
import string
from collections import defaultdict

import pytest

from labelscope.llm.exact_duplicates import exact_duplicates
from labelscope.operators import lookup
from tests.llm.samples import documents, odd_texts, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, best):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("partitions", [1, 40])
def test_equals_a_plain_grouping(spark, monkeypatch, largest, partitions):
    monkeypatch.setattr(lookup, "FREQUENT", 5)
    rng = random.Random(13)
    texts = [prose(rng, 5) for _ in range(60)]
    rows = [(i, rng.choice(texts), "a") for i in range(300)] + [(400 + i, "Common Ä text", None) for i in range(200)]
    rows += [(700 + i, "common Ä TEXT", None) for i in range(3)] + [(800, "common ä text", None)]
    rows += [(900 + i, t, "odd") for i, t in enumerate(odd_texts())]
    rng.shuffle(rows)
    found = exact_duplicates(documents(spark, rows).repartition(partitions), largest).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == plain(rows, max if largest else min)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", None)] * 3 + [(None, "a", None), (None, "b", None), (None, "b", None), (2, None, None), (3, "", None)]
    for largest in (False, True):
        found = exact_duplicates(documents(spark, rows), largest).collect()
        kept = sorted((str(r.doc_id), r.group_size) for r in found if r.kept)
        assert kept == [("1", 4), ("3" if largest else "2", 2), ("None", 2)]
        assert all(r.keep_id == 1 for r in found if r.group_size == 4)


def test_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
