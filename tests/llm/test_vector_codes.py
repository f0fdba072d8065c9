import math

import numpy as np
import pytest

from orderhouse.llm.vector_codes import Tree, assign, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long, rows int"


def by_hand(rows, parts=4, entries=256, rounds=4, scale=1024):
    """Plain k-means over whole numbers: vec_id to (code, error), and the codebooks."""
    finite = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    clean = sorted((i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in finite)
    width = len(clean[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in clean}
    books = [[cut[i][p] for i, _ in clean[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for v in cut.values():
                owned.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*owned[k])] if k in owned else e for k, e in enumerate(book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in c), sum(e for e, _ in c)) for i, c in codes.items()}, books


@pytest.mark.parametrize("n, entries", [(2, 256), (300, 7), (900, 60)])
def test_same_as_plain_k_means(spark, n, entries):
    random = np.random.default_rng(n)
    centres = random.normal(size=(9, 8))
    rows = [(i, [float(x) for x in (centres[i % 9] + random.normal(size=8) * 0.1 * (i % 4)) / 3]) for i in range(n)]
    rows += [(5000, None), (-1, [1.0, None] * 4), (5002, [float("nan")] * 8), (5003, [float("-inf")] * 8)]
    rows += [(n + i, rows[1][1]) for i in range(40)]  # equal vectors
    frame = spark.createDataFrame([(i, v, i % 3 or None, "c", 1, 2) for i, v in rows], SCHEMA).repartition(3)
    codes, books = compress_vectors(frame, entries=entries, block_rows=200)
    expected, expected_books = by_hand(rows, entries=entries)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_most_distances_are_saved_where_points_form_clusters():
    random = np.random.default_rng(3)
    points = np.floor(random.normal(size=(64, 8))[random.integers(0, 64, 4000)] * 1000 + random.normal(size=(4000, 8)) * 5)
    tree = Tree(points, 16)
    entries = np.unique(points[:200], axis=0)
    owner, computed = assign(tree, entries)
    distances = ((tree.points[:, None] - entries) ** 2).sum(axis=2)
    assert (owner == distances.argmin(axis=1)).all()
    assert computed < 0.25 * distances.size


def test_other_lengths_and_no_vectors(spark):
    rows = [(1, [1.0] * 8, 1, "c", 1, 2), (2, [1.0] * 4, 1, "c", 1, 2), (3, [2.0] * 8, 1, "c", 1, 2), (3, [2.0] * 8, 1, "c", 1, 2), (4, [], 1, "c", 1, 2)]
    assert sorted(r.vec_id for r in compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].collect()) == [1, 3, 3]
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
