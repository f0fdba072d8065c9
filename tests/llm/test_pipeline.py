import pytest

import corpus_pipeline


def test_stages_on_the_small_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after and (after <= before or name == "mixture")
        before = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.where("piece = 0").count() == before


@pytest.mark.parametrize("rows", ["odd_docs", "no_docs"])
def test_stages_take_odd_rows(spark, request, rows):
    odd = request.getfixturevalue(rows)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, "").count()


def test_repeated_rows_stay_single_through_the_mix(spark, odd_docs):
    found = corpus_pipeline.mixed(spark, odd_docs.where("doc_id = 8"), "")
    assert {r.text for r in found.collect()} <= {odd_docs.where("doc_id = 8").first().text}
