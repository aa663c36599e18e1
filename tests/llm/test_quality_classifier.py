"""Held-out accuracy on made-up good and bad texts."""

import random

from labelscope.llm.quality_classifier import learn_quality, with_quality
from tests.llm.samples import odd_texts, prose


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randint(30, 200))
        rows.append((i, text if i % 3 else text.replace(" ", rng.choice(["*** ", "!! ", " | "])), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = docs.selectExpr("doc_id", "good as quality")
    model = learn_quality(docs, labels.where("doc_id < 400"))
    found = with_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == (r.good == 1) for r in found) >= 0.95 * len(found)
    odd = with_quality(spark.createDataFrame([(t,) for t in odd_texts()], "text string"), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    for known in ("quality = 1", "quality = 0", "false"):  # a class, or both, without a label
        assert 0 <= with_quality(docs, learn_quality(docs, labels.where(known))).first().score <= 1


def junk_at_the_end(rng):
    return prose(rng, 800) + " " + prose(rng, 3_000).replace(" ", " | ")


def test_columns_named_like_labels_repeated_rows_and_no_rows(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60).replace(" ", " " if i % 2 else " *** "), "x", i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:150] + [(None, None, None, None)],
                                 "doc_id long, text string, quality string, own int")
    labels = docs.selectExpr("doc_id", "own as quality", "text").distinct()
    model = learn_quality(docs, labels)
    found = with_quality(docs, model).where("text is not null")
    assert found.where("(score >= 0.5) = (own = 1)").count() >= 0.95 * 450
    assert with_quality(docs.where("false"), model).collect() == []
    assert 0 <= with_quality(docs, learn_quality(docs.where("false"), labels)).first().score <= 1


def test_learns_from_all_parts_of_a_text(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 3_800) if i % 2 else junk_at_the_end(rng), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own int")
    model = learn_quality(docs, docs.selectExpr("doc_id", "own as quality"))
    probes = spark.createDataFrame([(prose(rng, 200),), (prose(rng, 200).replace(" ", " | "),)], "text string")
    clean, junk = (r.score for r in with_quality(probes, model).collect())
    assert clean > 0.5 > junk
