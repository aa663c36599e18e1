"""Held-out accuracy, phrases against a plain parse, and odd texts."""

import random

import numpy as np

from labelscope.llm import language
from labelscope.llm.language import SAMPLE_CHARS, Parser, learn_languages, plain_letters, with_language
from tests.llm.samples import odd_texts

SYLLABLES = {"aa": "the an er ing on re st".split(), "bb": "que ción os ar ñ ez la".split(), "cc": "ung sch ß ber ei te ü".split()}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_phrases_equal_a_plain_parse():
    rng = random.Random(2)
    samples = tuple((lang, invented(rng, lang, 60)) for lang in SYLLABLES)
    texts = [invented(rng, lang, 12) for lang in SYLLABLES]
    counts, _ = Parser(samples).phrases(texts)
    for row, text in zip(counts, texts):
        for count, (_, sample) in zip(row, samples):
            phrases, phrase = 1, ""
            for c in plain_letters(text):
                if phrase + c in sample:
                    phrase += c
                else:
                    phrases, phrase = phrases + 1, c if c in sample else ""
            assert count == phrases


def test_many_letters_fit_in_memory_and_parse_alike(monkeypatch):
    rng = random.Random(4)
    letters = {f"l{i}": [chr(c) for c in range(first, first + n)] for i, (first, n) in enumerate(
        [(0x4E00, 4_000), (0x5E00, 5_000), (0xAC00, 3_000)] + [(0x61, 26)] * 7)}
    samples = tuple((lang, "".join(rng.choices(own, k=SAMPLE_CHARS))) for lang, own in letters.items())
    texts = ["".join(rng.choices(own, k=300)) for own in letters.values()]
    dense = [Parser(samples[i:i + 1]).phrases(texts)[0][:, 0].tolist() for i in (3, 9)]
    found = Parser(samples)
    held = found.code.nbytes + sum(a.nbytes for m in found.moves for a in vars(m).values() if isinstance(a, np.ndarray))
    assert held < 150 << 20
    assert [row.argmin() for row in found.phrases(texts)[0][:3]] == [0, 1, 2]
    monkeypatch.setattr(language, "DENSE_CELLS", 0)
    assert [Parser(samples[i:i + 1]).phrases(texts)[0][:, 0].tolist() for i in (3, 9)] == dense


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, lang, rng.randint(6, 90)), lang) for i, lang in enumerate(list(SYLLABLES) * 80)]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "la la", None)], "doc_id long, text string, lang string")
    samples = learn_languages(frame.where("doc_id < 120 or doc_id >= 900"))
    found = with_language(frame.where("doc_id between 120 and 899"), samples).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) and all(0 <= r.score <= 1 for r in found)
    odd = with_language(spark.createDataFrame([(t, 1.5) for t in odd_texts()], "text string, score double"), samples).collect()
    for r in odd:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1
    assert learn_languages(frame.where("false")) == ()
    assert with_language(frame.where("doc_id = 1"), ()).first().lang_pred == "und"


def test_language_of_few_texts_with_many_copies(spark):
    rng = random.Random(5)
    few = [invented(rng, "aa", 20) for _ in range(6)]
    rows = [(t, "aa") for t in few for _ in range(5_000)] + [(invented(rng, "bb", 20), "bb") for _ in range(50)]
    samples = dict(learn_languages(spark.createDataFrame(rows, "text string, lang string")))
    assert all(plain_letters(t) in samples["aa"] for t in few)


def test_sample_is_not_the_common_opening(spark):
    rng = random.Random(6)
    opening = invented(rng, "aa", 12)
    texts = [f"{opening} {invented(rng, 'aa', 150)}" for _ in range(500)] + [f"{opening} {i}" for i in range(100)]
    samples = dict(learn_languages(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")))
    assert samples["aa"].count(plain_letters(opening)[:20]) <= 40 and 12_000 < len(samples["aa"]) <= SAMPLE_CHARS
