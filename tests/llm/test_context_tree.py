import re
from collections import Counter
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import context_tree
from orderhouse.llm.context_tree import Table, gram_scores, score_texts

from .conftest import as_docs


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_word_scores_match_a_plain_count(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_SHARE", 8)  # so that both ways of looking words up are used
    docs = odd_docs.union(as_docs(spark, ["The the THE cat", "É é cat dog", "a new-word cat"] * 3, start=100))
    rows = docs.collect()
    seen = Counter(w for r in rows if r.doc_id % 3 for w in words(r.text))
    total, distinct = sum(seen.values()), len(seen)
    base = {r.doc_id: sum(log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(r.text)) for r in rows}
    got = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    text = {r.doc_id: r.text for r in rows}
    for r in got:
        own = words(text[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base[r.doc_id])
        assert r.score < 0


def test_probabilities_add_up_and_known_text_is_likelier(spark):
    docs = as_docs(spark, ["the cat sat on the mat and the dog sat on the cat"] * 50 + ["the dog and the cat", "xq zvw kkj qqp zzxvb"])
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 50).collect()}
    assert scores[50] > scores[51] / 3
    text = b"\0" * 5 + b"abracadabra" * 9
    seen = Counter(int.from_bytes(text[i : i + 6]) for i in range(len(text) - 5))
    contexts = {key >> 8 for key in seen} | {int.from_bytes(b"zzabr")}
    keys = [(c << 8 | symbol, 1, seen[c << 8 | symbol]) for c in contexts for symbol in range(256)]
    total = Counter()
    for r in gram_scores(spark.createDataFrame(keys, "key long, n long, trained long")).collect():
        total[r.key >> 8] += 10**r.log10
    assert len(total) == len(contexts) and all(abs(t - 1) < 1e-9 for t in total.values())
    docs = as_docs(spark, ["abracadabra" * 9, "abra", "aabr"])
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert scores[1] > scores[2]


def plain_score(training, text):
    """The context tree of the training texts, followed bit by bit for one text."""
    seen = {}

    def decisions(text):
        data = b"\0" * 5 + text.encode() + b"\0"
        for i in range(5, len(data)):
            for k in range(8):
                node = (k, data[i] >> (8 - k))
                yield [(data[i - d : i], node) for d in range(6)], data[i] >> (7 - k) & 1

    for path, bit in (x for t in training for x in decisions(t)):
        for at in path:
            seen.setdefault(at, [0, 0])[bit] += 1
    kt = {at: lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi) for at, (a, b) in seen.items()}
    own, below, split = {}, {}, Counter()
    for at in sorted(seen, key=lambda at: -len(at[0])):
        context, node = at
        own[at], below[at] = 1, kt[at]
        if len(context) < 5:
            both = max(kt[at], split[at]) + log(1 + exp(-abs(kt[at] - split[at])))
            own[at], below[at] = exp(kt[at] - both), both - log(2)
        if context:
            split[context[1:], node] += below[at]
    score = 0
    for path, bit in decisions(text):
        chance, mixed, left = 0.5, 0, 1
        for at in path:
            if at in seen:
                estimate = (seen[at][1] + 0.5) / (sum(seen[at]) + 1)
                chance = mixed + left * estimate
                mixed, left = mixed + left * own[at] * estimate, left * (1 - own[at])
        score += log10(chance if bit else 1 - chance)
    return score


@pytest.mark.parametrize("most_sent", [context_tree.MOST_SENT, 40, 0])
def test_contexts_count_however_rare_they_are(spark, monkeypatch, most_sent):
    monkeypatch.setattr(context_tree, "MOST_SENT", most_sent)  # so that both ways of looking bytes up are used
    monkeypatch.setattr(context_tree, "CHUNK", 5)
    training = ["the cat sat on the mat " * 4000, "quartz jinx", "quartz jinx"]
    docs = as_docs(spark, [*training, "quartz jinx", "the quartz cat", "Ωmega", ""])
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 3).collect()}
    for i, text in enumerate(["quartz jinx", "the quartz cat", "Ωmega", ""], start=3):
        assert got[i] == pytest.approx(plain_score(training, text), rel=1e-5)


def test_nothing_to_learn_from(no_docs, odd_docs):
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert {r.n_known for r in score_texts(odd_docs, F.lit(False)).collect()} == {0}


def test_a_text_without_an_id_is_scored_like_others(spark):
    docs = as_docs(spark, ["the cat sat on the mat", "the mat"])
    docs = docs.union(as_docs(spark, ["the mat"]).withColumn("doc_id", F.lit(None).cast("long")))
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert len(scores) == 3 and scores[None] == scores[1]


def test_table_finds_exactly_its_keys():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000, dtype=np.uint64)
    table = Table(keys[:2500], np.arange(2500), -1)
    assert (table[keys[:2500]] == np.arange(2500)).all() and (table[keys[2500:]] == -1).all()
