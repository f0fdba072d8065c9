import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderhouse.llm.repeats import COVER, PERIOD, remove_repeats

from .conftest import as_docs


def by_hand(docs, length=100):
    """docs: doc_id to text; every string of the given length is looked up among those before it."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, sha256(kept).hexdigest())
    return out


def test_the_cover_has_every_difference():
    assert {(int(a) - int(b)) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_looking_up_every_string(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (15, 20, 22, 40, 200)] + ["ab" * 200, "x" * 99, "y" * 100, "z" * 101]
    texts = []
    for _ in range(250):
        parts = [" ".join(word() for _ in range(rng.randrange(40)))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 2)
            parts += [p[cut:] if rng.random() < 0.5 else p, word()]
        texts.append(rng.choice(["", " "]).join(parts))
    texts += texts[:30]
    rng.shuffle(texts)
    docs = as_docs(spark, texts).repartition(5)
    rows = remove_repeats(docs, bucket_keys=2000, with_text=True).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == by_hand(dict(enumerate(texts)))
    whole = [r for r in rows if sha256(r.text.encode()).hexdigest() == r.kept_sha256]
    assert len(whole) > 0.9 * len(rows)  # in the others a character was cut in two


def test_texts_of_opposite_patterns_are_kept(spark):
    """Every hundredth letter follows a pattern whose sums modulo powers of two are those of its opposite."""
    rng = random.Random(5)
    letters = [rng.choice("cdefgh") for _ in range(25_600)]
    texts = []
    for marks in ("ab", "ba"):
        for i in range(256):
            letters[100 * i] = marks[i.bit_count() % 2]
        texts.append("".join(letters))
    rows = remove_repeats(as_docs(spark, [*texts, texts[0]])).orderBy("doc_id").collect()
    assert [r.n_removed for r in rows] == [0, 0, 25_600]


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    expected = by_hand({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0


def test_texts_without_an_id_come_last(spark):
    text = " ".join(str(i) for i in range(60))
    docs = as_docs(spark, [text + " and more"]).withColumn("doc_id", F.lit(None).cast("long")).union(as_docs(spark, [text], start=9))
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {9: 0, None: len(text)}
