"""Top lists against a full sort."""

import random

from labelscope.llm import vector_search
from labelscope.llm.vector_search import best_matches, embedding_matches


def plain(vectors, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_a_full_sort_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_ROWS", 9)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    rng = random.Random(4)
    vectors = [(i, [rng.randint(-2, 2) for _ in range(3)]) for i in range(300)] + [(900, [1, 1]), (901, [2, 1])]
    frame = spark.createDataFrame(vectors + [(None, [1, 1, 1]), (950, None)], "vec_id long, vector array<long>")
    queries = [v for v in vectors if v[0] % 25 == 0]
    found = best_matches(frame, frame.where("vec_id % 25 = 0"), k=4)
    assert sorted(tuple(r) for r in found.collect()) == plain(vectors, queries, 4)


def test_embeddings_with_bad_components(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [None, 1.0]), (50, [0.1, 0.2])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted(tuple(r) for r in embedding_matches(spark, str(tmp_path)).collect())
    assert found == [(0, 1, 1, 32_512), (0, 2, 50, 25 * 128 - 51), (50, 1, 1, 256 * 76), (50, 2, 0, 25 * 128 - 51)]


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert best_matches(none, none).count() == 0
