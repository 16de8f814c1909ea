"""Vector codes against plain k-means in whole numbers, on small tables with odd rows."""

import numpy as np
import pytest

from ledgerloom.llm import vector_codes


def plain_codes(points, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry."""
    books, codes = [], []
    for own in np.split(points, parts, axis=1):
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            near = ((own[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            if turn < rounds:
                book = np.array([own[near == e].sum(axis=0) // (near == e).sum() if (near == e).any() else book[e] for e in range(len(book))])
        books.append(book)
        codes.append(near)
    return np.stack(codes, axis=1), np.stack(books)


@pytest.mark.parametrize("spread", [0.02, 1.0])  # tight groups, whose balls one entry owns, and none
def test_codes_equal_plain_kmeans(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "SHARD", 300)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((9, 12))[draw.integers(0, 9, 900)] + spread * draw.standard_normal((900, 12))
    vectors[50:90] = vectors[3]  # ties
    rows = [(i, v, i % 3 if i % 7 else None, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(-1, None, 1, "x"), (-2, [float("nan")] * 12, 1, "x"), (-3, [None] * 12, 1, "x"), (-4, [1.0], 1, "x"), (-5, [float("inf")] * 12, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, codes string").repartition(3)
    coded, books = vector_codes.coded_vectors(table, 3, 16, 4)
    points = np.floor(vectors * 1024).astype(np.int64)
    codes, expected = plain_codes(points, 3, 16, 4)
    assert (books == expected).all()
    got = {r.vec_id: (r.codes, r.error, r.label) for r in coded.collect()}
    far = sum(((own - book[c]) ** 2).sum(axis=1) for own, book, c in zip(np.split(points, 3, axis=1), expected, codes.T, strict=True))
    assert got == {i: (codes[i].tolist(), int(far[i]), None if r[2] is None else str(r[2])) for i, r in enumerate(rows)}


def test_balls_with_one_candidate_are_taken_whole():
    draw = np.random.default_rng(2)
    points = np.floor(1000 * (draw.integers(0, 4, (600, 1)) * 50 + draw.standard_normal((600, 3))))
    tree = vector_codes.MetricTree(points)
    assert sorted(tree.order) == list(range(600)) and tree.last[0] == 600
    for a, z, centre, radius in zip(tree.first, tree.last, tree.centre, tree.radius, strict=True):
        assert np.sqrt(((points[tree.order[a:z]] - centre) ** 2).sum(axis=1)).max() <= radius + 1e-6
    table = {name: getattr(tree, name) for name in vector_codes.TREE}
    entries = np.floor(1000 * np.arange(4)[:, None] * 50 * np.ones(3))
    codes, sums, counts = vector_codes.nearest_entries(table, np.full_like(points, np.nan), entries)  # no point is looked at
    assert (sums[2] == points[codes == 2].sum(axis=0)).all() and counts.sum() == 600


def test_empty_and_short_tables(spark):
    kinds = "vec_id long, embedding array<float>, label int"
    assert vector_codes.coded_vectors(spark.createDataFrame([(1, None, 1)], kinds))[0].count() == 0
    rows = [(2, [0.5] * 4, 1), (2, [0.25] * 4, 1), (2, [0.25] * 4, 1)]
    coded, books = vector_codes.coded_vectors(spark.createDataFrame(rows, kinds))
    assert books.shape == (4, 3, 1) and sorted((r.codes[0], r.error) for r in coded.collect()) == [(0, 0), (0, 0), (2, 0)]
