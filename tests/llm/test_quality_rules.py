"""Measurements against a plain count, and policies as sets of rules."""

import random
import re

from labelscope.llm.quality_rules import BASE, RULES, STRICT, ablation, fails, measure_text, rule_ledger
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines, repeated = text.split("\n"), 0
    for i, line in enumerate(lines):
        repeated += bool(WORD.search(line)) and line in lines[:i]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside))


def test_measurements_equal_a_plain_count():
    rng = random.Random(3)
    texts = [t for t in odd_texts() if not t or len(t) < 2_000]
    for _ in range(60):
        lines = [" ".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(6)]
        texts.append("\n".join(rng.choices(lines, k=8)))
    for text in texts:
        assert measure_text(text)[:5] == plain(text)


def test_ledger_policies_and_ablation(spark):
    rng = random.Random(1)
    good = prose(rng, 80)
    rows = [(1, good, "a"), (2, good.replace(" ", "*** "), "a"), (3, "two words", None), (4, "la la la " * 30, "b"),
            (None, good.upper(), "b"), (6, None, "b"), (6, None, "b")]
    ledger = rule_ledger(documents(spark, rows))
    kept = [(r.doc_id, r.base, r.strict) for r in
            ledger.select("doc_id", fails(BASE).alias("base"), fails(STRICT).alias("strict")).collect()]
    assert kept == [(1, False, False), (2, False, True), (3, True, True), (4, True, True), (None, False, True),
                    (6, True, True), (6, True, True)]
    report = {r["rule"]: (r.failed, r.failed_alone) for r in ablation(ledger, STRICT).collect()}
    assert set(report) == {name for _, name, _ in RULES}
    assert report["few_words"] == (3, 3) and report["symbols"] == (1, 1) and report["capitals"] == (1, 1)


def test_empty_table(spark):
    assert rule_ledger(documents(spark, [])).count() == 0
