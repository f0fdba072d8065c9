import random

from orderhouse.llm.language import drop_unidentified, identify_languages

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ñéüíöß"}


def invented(rng, lang, words):
    return " ".join("".join(rng.choice(ALPHABETS[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, lang, rng.choice([8, 60, 400])), lang, "x") for i, lang in enumerate(random.Random(1).choices(list(ALPHABETS), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = identify_languages(docs.where("doc_id >= 400"), docs.where("doc_id < 400")).collect()
    assert len(found) == 200
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 198
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found) <= 4


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in identify_languages(odd_docs, odd_docs).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {1, 2, 3}
    assert all(found[i].rejected and found[i].score == 0 for i in (1, 2, 3))
    assert drop_unidentified(odd_docs, odd_docs).columns == odd_docs.columns
    assert {r.lang_pred for r in identify_languages(odd_docs, no_docs).collect()} == {"und"}
    assert identify_languages(no_docs, odd_docs).count() == 0
