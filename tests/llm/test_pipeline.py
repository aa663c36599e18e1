"""Every stage of the corpus pipeline on small tables with odd and repeated rows, and on none."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, known_language, mixed, one_of_each_group, packed, without_repeats
from tests.llm.samples import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], SCHEMA)


def kept(frame):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in frame.collect())


@pytest.mark.parametrize("name, stage", STAGES)
def test_no_rows(spark, name, stage):
    found = stage(spark, table(spark, []), None)
    assert found.count() == 0 and (name == "packing" or found.columns == ["doc_id", "text", "lang", "source", "n_chars"])


def test_language_fills_gaps_and_rejects_texts_without_letters(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40), "aa", "s") for i in range(40)] + [(50, prose(rng, 40), None, None)] * 2
    rows += [(60, None, "aa", "s"), (61, "123 !!", "aa", "s"), (None, prose(rng, 40), "aa", "s")]
    found = known_language(spark, table(spark, rows), None)
    assert kept(found) == [-1, *range(40), 50, 50] and {r.lang for r in found.collect()} == {"aa"}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    text, other = prose(rng, 400), prose(rng, 400)
    rows = [(5, text, "aa", "s"), (3, text.upper(), "aa", "s"), (9, other, "aa", "s"), (9, other, "aa", "s")]
    rows += [(20, None, "aa", "s"), (21, "", "aa", "s"), (None, prose(rng, 400), None, None)]
    assert kept(one_of_each_group(spark, table(spark, rows), None)) == [-1, 3, 9, 20]


def test_repeated_passages_go(spark):
    rng = random.Random(3)
    shared = prose(rng, 80)
    rows = [(i, f"{prose(rng, 30)} {shared} {prose(rng, 30)}", "aa", "s") for i in range(3)] + [(7, None, None, None)]
    found = without_repeats(spark, table(spark, rows), None).collect()
    assert len(found) == 4 and all(shared not in r.text and r.n_chars == len(r.text) for r in found)
    assert all(len(r.text) > 60 for r in found if r.doc_id < 7)


def test_mixture_and_packing_use_all_rows_given(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 50), "aa", "ab"[i % 2]) for i in range(40)] + [(90, None, None, None)]
    documents = table(spark, rows)
    mixture = mixed(spark, documents, None)
    assert mixture.columns == documents.columns and set(kept(mixture)) <= {r[0] for r in rows} and mixture.count() >= 40
    pieces = packed(spark, documents, None).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in rows} and all(len(r.ids) == r.length for r in pieces)


def test_whole_run(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, prose(rng, 120), "aa", "ab"[i % 2]) for i in range(30)] + [(40, "123", None, "a")]
    table(spark, rows + [(50, rows[0][1], "aa", "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(range(30)) and len({r.doc_id for r in found}) >= 28
