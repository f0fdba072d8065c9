from collections import defaultdict
from zlib import crc32

from orderhouse.llm.sharding import best_fit_decreasing, even_bins, shard_documents

from .conftest import as_docs


def test_best_fit_fills_the_tightest_bin():
    assert best_fit_decreasing([5, 7, 3, 5], 10) == [1, 0, 0, 1]
    assert max(even_bins([4, 4, 4, 4, 2, 2, 2, 2], 4)) == 3


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["t" * (i * 31 % 500) + str(i) for i in range(2000)] + ["the same text " * 5] * 300
    rows = shard_documents(as_docs(spark, texts), slot_rows=16).collect()
    size, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == crc32(texts[r.doc_id].encode())
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id]].add(r.shard)
    assert sorted(size) == list(range(8))
    assert max(size.values()) <= 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_a_group_of_a_third_of_all_bytes_leaves_the_other_shards_even(spark):
    texts = ["t" * (i * 31 % 500) + str(i) for i in range(2000)] + ["the same text " * 18] * 1000
    size = defaultdict(int)
    for r in shard_documents(as_docs(spark, texts)).collect():
        size[r.shard] += r.size
    *others, largest = sorted(size.values())
    assert largest == 1000 * (14 * 18 + 1) and 0.3 < largest / sum(size.values()) < 0.37
    assert len(others) == 7 and max(others) <= 1.01 * min(others)


def test_odd_rows(odd_docs, no_docs):
    rows = shard_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.size for r in rows if r.doc_id in (1, 2)} == {1}
    assert shard_documents(no_docs).count() == 0
