import re

import pytest

from orderhouse.llm.mixture import mix_sources, source_targets

from .conftest import as_docs


def test_targets_stop_at_the_limit_and_share_the_rest():
    targets = source_targets({"a": 100, "b": 10, "c": 490, None: 400}, (1, 2, 3), 3)
    assert targets["b"] == 30
    assert sum(targets.values()) == pytest.approx(1000)
    assert targets["c"] == pytest.approx(3 * targets["a"])
    assert targets[None] == pytest.approx(targets["a"])


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = as_docs(spark, ["w " * (1 + i * 37 % 400) for i in range(900)], "a").union(
        as_docs(spark, ["v " * (1 + i * 53 % 300) for i in range(500)], "b", 1000)
    ).union(as_docs(spark, ["u " * 20] * 60, None, 2000))
    rows = mix_sources(docs, block_rows=128).collect()
    assert len(rows) == 1460
    by_source = {}
    for r in rows:
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        by_source.setdefault(r.source_size, [r.target, 0])[1] += r.taken
    assert len(by_source) == 3
    for target, taken in by_source.values():
        assert taken == pytest.approx(target, abs=400)
    key = lambda rows: sorted((r.doc_id, r.taken) for r in rows)
    assert key(rows) == key(mix_sources(docs.repartition(7), block_rows=128).collect())


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    text = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id])) for r in rows)
    assert mix_sources(no_docs).count() == 0
