"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = "the an er ing on re st ha nd or es ed ti at ly".split()


def prose(rng: random.Random, words: int) -> str:
    """Invented words; a sentence ends now and then."""
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(["", "", "", "", ".", ","]) for _ in range(words)]
    return " ".join(out)


def documents(spark, rows):
    """``rows`` of (doc_id, text, source), with a column that clashes with what operators add."""
    return spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, source string, size int")


def odd_texts() -> list:
    return [None, "", " ", "\n\n", "a", "ß é x", "tab\tand  two spaces ", "!!! ### ???", "x" * 30_000, "a b " * 4_000,
            "same text twice", "same text twice", " lead", "a \n b", "don't we'll  it's", "数字 １２ ok"]
