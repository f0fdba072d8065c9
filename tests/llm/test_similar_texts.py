import random
from collections import defaultdict

import pytest

from orderhouse.llm.components import components
from orderhouse.llm.similar_texts import least_matches, similar_texts

from .conftest import as_docs


def by_hand(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (root(i), links[i]) for i in range(len(texts))}


def near_copies(seed):
    """Invented texts: groups of copies with one to twelve words changed, short texts, and texts sharing a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(60))
    texts = [passage + " " + " ".join(word() for _ in range(rng.choice([3, 10, 60]))) for _ in range(60)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 40, 150, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(12)):
                copy[rng.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    return texts + [None, "", " \n", "one two", "one  two", "one two three"]


@pytest.mark.parametrize("tile", [1024, 8])
def test_same_as_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr("orderhouse.llm.similar_texts.TILE_NODES", tile)
    texts = near_copies(tile)
    rows = similar_texts(as_docs(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == by_hand(texts)


def test_odd_rows(odd_docs, no_docs):
    found = defaultdict(list)
    for r in similar_texts(odd_docs).collect():
        found[r.class_id].append(r.doc_id)
    assert sorted(map(sorted, found.values())) == [[-9], [1, 2, 3], [4], [5], [6, 7], [8, 8]]
    assert similar_texts(no_docs).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_pairs_are_dropped_only_when_hopeless():
    least = least_matches(0.8, 1e-6)
    assert len(least) == 8 and least == sorted(least) and 70 < least[-1] < 102
