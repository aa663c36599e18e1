"""Codes of vectors against k-means that compares everything with everything."""

import hashlib
import random

import numpy as np
import pytest

from labelscope.llm.vector_codes import compress_vectors, embedding_codes, hilbert_order, shortlists


def plain_codes(vectors, parts, entries, rounds):
    """``{row: (code, error)}`` and the codebooks, for ``vectors`` of (id, components) in order."""
    size = len(vectors[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v in vectors]
    books = [[own[p] for own in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut:
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = [[nearest(own[p], books[p]) for p in range(parts)] for own in cut]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("n, spread", [(400, 3), (400, 1_000), (5, 10), (1, 1)])
def test_equals_plain_k_means(spark, n, spread):
    rng = random.Random(n + spread)
    centres = [[rng.randint(-spread, spread) for _ in range(12)] for _ in range(6)]
    vectors = [(i, [c + rng.randint(-1, 1) for c in rng.choice(centres)]) for i in range(n)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(3)
    coded, books = compress_vectors(frame, parts=4, entries=16, rounds=2)
    expected, plain_books = plain_codes(vectors, 4, 16, 2)
    assert books.tolist() == plain_books
    assert [(r.code, r.error) for r in coded.orderBy("vec_id").collect()] == expected


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    # Coordinates are scaled to ten bits, so the corners of that finer grid stand for its cells.
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).mean() > 0.95


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-20, 20, (30, 3))
    for _ in range(200):
        points = rng.integers(-20, 20, 3) + rng.integers(0, 6, (10, 3))
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        nearest = (distances == distances.min(axis=1)[:, None]).any(axis=0)
        assert not (nearest & ~shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]).any()


def test_odd_embeddings(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(i, [(i * j % 7 - 3) / 8 + 0.001 for j in range(32)], [None, 3][i % 2]) for i in range(90)]
    bad = [(100, None, 1), (101, [nan] * 32, 1), (102, [inf] * 32, None), (103, [None] + [0.5] * 31, 1)]
    repeated = good + [good[70]]
    spark.createDataFrame(repeated + bad, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_codes(spark, str(tmp_path)).orderBy("vec_id").collect()
    rows = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).tolist(), label) for i, v, label in
                  [(i, v, label or -1) for i, v, label in repeated])
    expected, books = plain_codes([r[:2] for r in rows], 16, 64, 2)
    by_label = {label: sum(e for (_, e), r in zip(expected, rows) if r[2] == label) for label in (3, -1)}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert [tuple(r) for r in found] == [
        (r[0], "".join(f"{c:02x}" for c in code), error, by_label[r[2]], hashlib.sha256(text.encode()).hexdigest())
        for r, (code, error) in zip(rows, expected)]


def test_vectors_of_different_lengths_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [5, 5, 5, 5, 5]), (2, [5]), (None, []), (3, None)], "vec_id long, vector array<long>")
    coded, books = compress_vectors(frame, parts=2)
    assert books.shape == (2, 3, 3) and [r.error for r in coded.collect()] == [0, 0, 0]
    coded, books = compress_vectors(frame.where("false"))
    assert coded.count() == 0 and books.shape[1] == 0
