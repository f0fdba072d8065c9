import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm.top_inner_products import block_bounds, bounded_scores, distances, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def by_hand(rows, every, k):
    clean = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in clean:
        if q % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("n", [3, 700])
def test_same_as_brute_force(spark, n):
    random = np.random.default_rng(n)
    rows = [(i, [float(x) for x in random.normal(size=12) * (1 + i % 3)], 0) for i in range(n)]
    rows += [(n + i, rows[1][1], 0) for i in range(9)]  # ties
    rows += [(5000, None, 0), (5010, [1.0, None], 0), (5020, [float("nan")] * 12, 0), (5030, [float("inf")] * 12, 0), (5040, [], 0), (5050, [2.0], 0)]
    rows += [(None, rows[0][1], 0)]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=100, query_rows=7)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 10, 5)


def test_pivots_rule_out_most_vectors_of_other_clusters():
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 12)) * 1000
    blocks = [np.floor(c + random.normal(size=(50, 12)) * 20).astype(np.int64) for c in centres]
    pivots = np.array([b[0] for b in blocks])
    evaluated = whole = 0
    for query in (b[1] for b in blocks):
        kth = np.sort(np.concatenate(blocks) @ query)[-6]
        sq, to = distances(query[None], pivots)
        for block in blocks:
            squares, to_pivots = distances(block, pivots)
            bounds = bounded_scores(sq[0], squares, np.abs(to_pivots - to).max(axis=1))
            assert (bounds >= block @ query).all() and block_bounds(sq, to, squares, to_pivots)[0] >= (block @ query).max()
            evaluated += (bounds >= kth).sum()
            whole += block_bounds(sq, to, squares, to_pivots)[0] < kth
    assert evaluated < 0.3 * 20 * 1000 and whole > 0.6 * 20 * 20


def test_no_vectors(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
