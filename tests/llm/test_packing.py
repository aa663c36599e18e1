"""Packed pieces give back every document's ids, in full sequences and in source shares."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from labelscope.llm import packing
from labelscope.llm.packing import LENGTH, encoder, pack_documents, vocabulary
from tests.llm.samples import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_public_tokenizer(tokenizer):
    rng = random.Random(6)
    texts = [t for t in odd_texts() if t] + [prose(rng, 50) for _ in range(20)]
    texts += ["".join(rng.choices([" ", "\n", "a", "'s", "1", "!", "\t", "é", " "], k=30)) for _ in range(2_000)]
    for text in texts:
        assert encoder(vocabulary()).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_ids_of_mixed_white_space(tokenizer):
    texts = ["one \u00a0 \u00a0 two", "one\u00a0 \u00a0two", "one \n \n two", "one\n \ttwo", "\u00a0 \u00a0 one", "one \u00a0 \u00a0"]
    for gap in itertools.product(" \u00a0\n\u3000", repeat=5):
        texts += ["one" + "".join(gap) + "two three", "".join(gap) + "one", "one" + "".join(gap)]
    for text in texts:
        assert encoder(vocabulary()).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_ids_of_added_tokens_and_long_white_space(tokenizer):
    end = "<|endoftext|>"
    texts = [end, f"a {end} b", f"a  {end}  b", f"x{end}{end}y", f"one two\n{end}\nthree", "<|endoftext|", f" {end}"]
    texts += ["one" + " " * 1_000_000 + "two", "one\n" + "\n" * 1_000_000, f"{end}{' ' * 60_000}{end}"]
    for text in texts:
        assert encoder(vocabulary()).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_result_can_be_counted_and_narrowed(spark):
    rows = [(i, "one two three", ["a", "b", None][i % 3]) for i in range(60)]
    found = pack_documents(documents(spark, rows), vocabulary())
    assert found.count() >= 60
    assert sorted({r.doc_id for r in found.select("doc_id").collect()}) == list(range(60))
    assert found.agg({"length": "sum"}).first()[0] == 60 * 4
    assert found.groupBy("sequence_id").count().count() >= 1


def test_round_trip_padding_and_shares(spark, tokenizer, monkeypatch):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(1, 900)), ["a", "a", "b", None][i % 4]) for i in range(400)]
    rows += [(1_000 + i, t, "odd") for i, t in enumerate(odd_texts())]
    texts = {r[0]: r[1] or "" for r in rows}
    monkeypatch.setattr(packing, "PART_BYTES", 400_000)
    found = pack_documents(documents(spark, rows), vocabulary(), with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [i for r in own for i in r.ids]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert own[0].doc_tokens == len(ids)
    full = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        size = sum(r.length for r in own)
        assert size <= LENGTH and size & (size - 1) == 0  # nothing is padded
        full += size == LENGTH
    assert full > 0.8 * len(sequences)
    source = {r[0]: r[2] for r in rows}
    shares = [Counter() for _ in range(2)]
    for number, own in enumerate(s for _, s in sorted(sequences.items())):
        for r in own:
            shares[number % 2][source[r.doc_id]] += r.length
    assert abs(shares[0]["a"] / shares[0].total() - shares[1]["a"] / shares[1].total()) < 0.1


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "one two", "a")] * 3 + [(None, None, None)]
    found = pack_documents(documents(spark, rows), vocabulary()).collect()
    assert sum(r.length for r in found) == 3 * 3 + 1
    assert pack_documents(documents(spark, []), vocabulary()).count() == 0
