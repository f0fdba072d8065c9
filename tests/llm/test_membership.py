import orderhouse.llm.membership as membership


def test_marks_exactly_the_listed(spark, monkeypatch):
    monkeypatch.setattr(membership, "BITS", membership.ROW_BITS)  # so few bits that many ids share one
    rows = spark.range(40_000).selectExpr("if(id = 7, null, id - 5) AS doc_id", "'t' AS text")
    listed = spark.range(0, 60_000, 3).selectExpr("if(id = 9, null, id) AS doc_id")
    found = membership.marked(rows, listed, "is_listed").collect()
    assert len(found) == 40_000
    assert all(r.is_listed == (r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 3 == 0 and r.doc_id != 9) for r in found)


def test_an_empty_list_marks_nothing(odd_docs):
    found = membership.marked(odd_docs, odd_docs.limit(0), "is_listed")
    assert found.where("NOT is_listed").count() == odd_docs.count()
